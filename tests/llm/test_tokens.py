"""Token ids, token files and packing against the tokenizer itself."""

import zlib

import numpy as np
import pytest

from tillsight.llm import packing, token_files
from tillsight.llm.token_ids import encode_with_end, encoder, tokenizer_file
from tillsight.sources.checkpoints import run_dir

TEXTS = ["", None, "a", "Hello, world. It's 3.14!", "don't they'll .,. a., b!!", "été é́ ß İstanbul ΣΑΣ", "<|endoftext|> x", "a\tb\x1cq\x85z",
         "\n\n \n", "word " * 3000, "a,b;c... end."]


@pytest.fixture(scope="module")
def ids():
    whole = encoder(tokenizer_file()).tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return [e.ids for e in whole]


def test_words_give_the_ids_of_whole_texts(ids):
    for _, flat, lengths in encode_with_end(tokenizer_file(), TEXTS, 2):
        assert [list(x) for x in np.split(flat, np.cumsum(lengths))[:-1]] == [x + [2] for x in ids]


def test_elias_fano_selects_every_value():
    for values in ([0], [0, 0, 5, 5, 5, 9000], list(np.cumsum(np.random.default_rng(1).integers(0, 900, 3000)))):
        sequence = token_files.EliasFano.encode(np.array(values))
        assert sequence.values().tolist() == values == [sequence.select(i) for i in range(len(values))]


def test_files_return_documents_in_order(spark, ids):
    rows = [(i * 3 - 4, t, "kept out") for i, t in enumerate(TEXTS)]
    path = run_dir(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame(rows[::-1], "doc_id long, text string, start string"), path, tokenizer_file(), 2)
    got = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, _, _), own in zip(got, rows, ids, strict=True):
        raw = np.array(own + [2], "<u4")
        assert tuple(row) == (doc_id, start, len(raw), zlib.crc32(raw))
        start += len(raw)


def test_packing_loses_no_token(spark, ids):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file(), 1, 64).toPandas().sort_values(["doc_id", "start"])
    for doc_id, own in pieces.groupby("doc_id"):
        assert [i for x in own["ids"] for i in np.frombuffer(x, "<u2")] == ids[doc_id] + [1]
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    filled = pieces.sort_values(["sequence_id", "offset"])
    assert (filled["sequence_id"] * 64 + filled["offset"]).tolist() == (filled["length"].cumsum() - filled["length"]).tolist()
    assert (pieces["offset"] + pieces["length"]).max() <= 64
