"""Structured Streaming jobs over the arriving till feed.

The feed is a folder of Parquet files, one or more per arrival period, read in
arrival order. Each job validates and de-duplicates lines across micro-batches
and keeps its output current; all state lives in files under folders the
caller names (a checkpoint folder per job, a state folder and output tables),
so a stopped job resumes from its last committed batch without losing or
repeating a line.
"""
