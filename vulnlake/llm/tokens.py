"""Token ids of whole texts, cut into pieces of bounded length."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vulnlake.workers import ship_package

END = np.zeros(1, "<u4").tobytes()
ID_BYTES = 4


def stem_and_marks(word: str) -> tuple[str, str]:
    """A word in lower case without the punctuation marks at its end, and these.

    The tokenizer ignores case and never joins a letter or digit with a mark,
    so both parts encode as they do together. Words where that could fail stay
    whole: those with special tokens, or with letters whose lower case depends
    on their neighbours.
    """
    if "<|" in word or "\u03a3" in word or "\u0130" in word:
        return word, ""
    lower = word.lower()
    stem = lower.rstrip(punctuation)
    return (stem, lower[len(stem):]) if stem[-1:].isalnum() else (lower, "")


MEMO_WORDS = 1_500_000
PLAIN_PARTS = 2000
SLICE_BYTES = 4_000_000


class WordTokens(dict):
    """Ids of words as little-endian unsigned 32-bit bytes, each stem encoded
    once. Only blanks and line feeds separate words here, and the tokenizer
    splits at them too, so a text's ids are its words' ids in a row. The memo
    starts afresh at ``limit`` words."""

    def __init__(self, path: str, limit: int = MEMO_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(path), limit

        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode_plain(self, parts: list[str]) -> list[bytes]:
        """Ids of parts of letters only. They are encoded in a row, much faster
        than one by one, where the ids tell at which of them a word ends."""
        row = np.array(self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, "<u4")
        ends = ((np.flatnonzero(self.ends[row]) + 1) * ID_BYTES).tolist()
        if len(ends) != len(parts):
            return self._encode_each(parts)
        data = row.tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _encode_each(self, parts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        new = [(word, *stem_and_marks(word)) for word in words]
        parts = {part for _, stem, marks in new for part in (stem, marks)}.difference(self)
        plain = [part for part in parts if part.isalpha() and part.islower()]
        for start in range(0, len(plain), PLAIN_PARTS):
            some = plain[start:start + PLAIN_PARTS]
            self.update(zip(some, self._encode_plain(some)))
        others = list(parts.difference(plain))
        self.update(zip(others, self._encode_each(others)))
        for word, stem, marks in new:
            self[word] = self[stem] + self[marks]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text; null is empty. Arrow splits the texts and puts the ids
        in a row, so Python sees each word of ``texts`` once."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self) > self.limit:
            self.clear()
        known = list(map(self.get, words))
        new = [i for i, ids in enumerate(known) if ids is None]
        self._learn([words[i] for i in new])
        for i in new:
            known[i] = self[words[i]]
        ids = pa.array(known, pa.large_binary()).take(coded.indices)
        ends = np.r_[0, np.cumsum(pc.binary_length(ids).to_numpy())][np.r_[0, np.cumsum(split.value_lengths().to_numpy())]].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def word_tokens(path: str, limit: int = MEMO_WORDS) -> WordTokens:
    """The memo of a Python worker, kept from task to task."""
    return WordTokens(path, limit)


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of consecutive rows of about ``limit`` bytes, of one row at least."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, "right")))
        yield slice(start, stop)
        start = stop


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, memo_words: int = MEMO_WORDS) -> DataFrame:
    """The token pieces of ``docs`` (doc_id, text; null text is empty).

    Each document's ids are followed by the end id 0. Documents of more than
    ``capacity`` ids are cut into pieces of that many; the last may be shorter.
    A worker remembers the ids of ``memo_words`` words, about 250 bytes each.
    Returns doc_id, piece (from 0), start (the document's ids before it),
    length and ids (little-endian unsigned 32-bit).
    """
    ship_package(docs.sparkSession)
    step = capacity * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_tokens(tokenizer, memo_words)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            for part in slices(sizes, SLICE_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                encoded = [ids + END for ids in memo.encode(rows["text"])]
                counts = np.array([-(-len(ids) // step) for ids in encoded])
                owner = np.repeat(np.arange(len(encoded)), counts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                ids = [encoded[o][p * step:(p + 1) * step] for o, p in zip(owner, piece)]
                length = np.array([len(x) // ID_BYTES for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(piece * capacity),
                     pa.array(length), pa.array(ids, pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")
