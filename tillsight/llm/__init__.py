"""Preparing text corpora for training language models: cleaning, filtering, de-duplication, packing.

Each module holds one operator with a general ``DataFrame -> DataFrame`` interface and the job
that applies it to a folder of tables (``documents``, ``pages``, ``embeddings``, ``benchmark``,
``labels``).
"""
