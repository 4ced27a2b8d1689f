"""Token ids of whole texts, with each distinct word encoded once.

Byte-pair tokenizers that drop white space encode every white-space separated word on its own.
A worker therefore keeps the ids of the words it has met and assembles texts from them; the ids
equal those of encoding the text in one piece.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from itertools import islice

import numpy as np

#: Words whose ids a worker keeps before it starts afresh.
MAX_WORDS = 800_000


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

#: A lone full stop or comma behind a Latin letter. It is a pre-token of its own, so putting a
#: space before it changes no ids and leaves far fewer distinct words.
_MARK = re.compile(rb"(?:(?<=[a-z])|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]))([.,])(?=[ \n])")


class _Words(dict):
    """Numbers words in the order they are first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


class WordEncoder:
    """Encodes texts with a tokenizer file whose pre-tokens never span white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2") if max(vocabulary.values()) < 1 << 16 else np.dtype("<u4")
        suffix = spec["model"].get("end_of_word_suffix")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.lowers = "Lowercase" in json.dumps(spec.get("normalizer"))
        self._clear()

    def _clear(self) -> None:
        self.words, self.known = _Words(), 0
        self.pool, self.pool_size = np.zeros(1 << 16, self.dtype), 0
        self.start, self.length = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int32)

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of words made of letters only: each ends at its one end-of-word token."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int64)
        last = np.flatnonzero(self.ends[ids])
        if len(last) == len(words):
            return ids, np.diff(last, prepend=-1)
        return self._encode_each(words)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for x in ids for i in x], np.int64), np.array([len(x) for x in ids], np.int64)

    def _learn(self) -> None:
        """Encode the words met since the last call."""
        first, self.known = self.known, len(self.words)
        new = [w.decode("utf-8") for w in islice(self.words, first, None)]
        letters = np.array([w.isalpha() for w in new], bool)
        for rows, encode in ((np.flatnonzero(letters), self._encode_joined), (np.flatnonzero(~letters), self._encode_each)):
            if len(rows):
                self._store(first + rows, *encode([new[i] for i in rows]))

    def _store(self, codes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        while self.known > len(self.start):
            self.start, self.length = np.resize(self.start, 2 * len(self.start)), np.resize(self.length, 2 * len(self.length))
        while self.pool_size + len(ids) > len(self.pool):
            self.pool = np.resize(self.pool, 2 * len(self.pool))
        self.start[codes] = self.pool_size + np.cumsum(lengths) - lengths
        self.length[codes] = lengths
        self.pool[self.pool_size: self.pool_size + len(ids)] = ids
        self.pool_size += len(ids)

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has (none for null)."""
        if len(self.words) > MAX_WORDS:
            self._clear()
        words, counts = [], []
        for text in texts:
            raw = text.encode("utf-8") if text else b""
            own = _MARK.sub(rb" \1", raw.lower() if self.lowers else raw).replace(b"\n", b" ").split(b" ")
            words += own
            counts.append(len(own))
        codes = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        self._learn()
        lengths = self.length[codes].astype(np.int64)
        before = np.cumsum(lengths) - lengths
        ids = self.pool[np.repeat(self.start[codes] - before, lengths) + np.arange(lengths.sum())]
        per_text = np.add.reduceat(lengths, np.cumsum(counts) - counts) if counts else np.zeros(0, np.int64)
        return ids, per_text


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def chunks(texts: Sequence[str | None], characters: int = 2_000_000):
    """Ranges of rows that hold about ``characters`` characters (one row at least)."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) if text else 1
        if size >= characters:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def encode_with_end(path: str, texts: Sequence[str | None], end_id: int):
    """Per text its ids followed by ``end_id``, a few million characters at a time."""
    words = encoder(path)
    for first, last in chunks(texts):
        ids, counts = words.encode(texts[first:last])
        ends = np.cumsum(counts)
        yield first, np.insert(ids, ends, end_id), counts + 1
