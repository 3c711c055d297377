"""Short fingerprints of documents by one-permutation MinHash.

A text's five-word shingles are hashed once. The leading bits of a hash choose
its bin, and each bin keeps its least hash. An empty bin takes over the least
hash of another one: every bin visits all bins in an own random order and takes
the first that isn't empty, so that both of two similar texts borrow from the
same bin. Of each bin only a few bits are stored. Bins of different hashes agree
by chance then, which the estimate of similarity allows for.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from vulnlake.llm.scratch import bound_batches
from vulnlake.llm.shingles import SHINGLE_WORDS, WordHashes
from vulnlake.llm.tokens import slices
from vulnlake.workers import ship_package

BINS = 256
BITS = 4
HASH_BITS = 48
KNOWN_TEXTS = 50_000
BATCH_BYTES = 1 << 20


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed random-looking permutation of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class Fingerprints:
    """Fingerprints of texts as hexadecimal digits, one digit a bin. Those of
    the latest texts are remembered by digest, since texts often repeat."""

    def __init__(self):
        self.words, self.known = WordHashes(), {}
        cells = np.arange(1, BINS * BINS + 1, dtype=np.uint64).reshape(BINS, BINS)
        # The bins that each bin visits in turn when it is empty.
        self.visits = scramble(cells).argsort(axis=1)
        self.salt = scramble(np.arange(BINS, dtype=np.uint64) << np.uint64(HASH_BITS))

    def of(self, texts: list[str]) -> list[str]:
        """A text without words has the empty fingerprint."""
        texts = [text.encode() for text in texts]
        names = list(map(xxh3_128_digest, texts))
        if len(self.known) > KNOWN_TEXTS:
            self.known.clear()
        new = {name: text for name, text in zip(names, texts) if name not in self.known}
        keys, sizes = list(new), np.fromiter(map(len, new.values()), np.int64, len(new))
        for part in slices(sizes, BATCH_BYTES):
            self.known.update(zip(keys[part], self.compute([new[key] for key in keys[part]])))
        return [self.known[name] for name in names]

    def shingle_hashes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All shingles of some texts: the number of the text, and the hash. A
        text of fewer words is one shingle."""
        if len(self.words) > self.words.limit:
            self.words.clear()
        words = [text.lower().split() for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        total = int(sizes.sum())
        hashes = np.zeros(total + SHINGLE_WORDS, np.uint64)
        hashes[:total] = np.fromiter(map(self.words.__getitem__, chain.from_iterable(words)), np.uint64, total)
        owner = np.repeat(np.arange(len(texts)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(total)
        width = np.minimum(sizes, SHINGLE_WORDS)[owner]
        mixed = width.astype(np.uint64)
        for i in range(SHINGLE_WORDS):
            mixed = scramble(mixed + np.where(i < width, hashes[i:i + total], 0))
        starts = left >= width
        return owner[starts], mixed[starts] >> np.uint64(64 - HASH_BITS)

    def compute(self, texts: list[bytes]) -> list[str]:
        owner, hashes = self.shingle_hashes(texts)
        ordered = np.sort(owner.astype(np.uint64) << np.uint64(HASH_BITS) | hashes)
        # Texts have BINS cells each; a cell's first hash is its least.
        cells = (ordered >> np.uint64(HASH_BITS - BINS.bit_length() + 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(cells, prepend=-1))
        least, filled = np.zeros(len(texts) * BINS, np.uint64), np.zeros(len(texts) * BINS, bool)
        least[cells[first]] = ordered[first] & np.uint64((1 << HASH_BITS) - 1)
        filled[cells[first]] = True
        some = filled.reshape(-1, BINS).any(axis=1)
        empty = np.flatnonzero(~filled & np.repeat(some, BINS))
        for turn in range(BINS):
            if not len(empty):
                break
            visited = empty - empty % BINS + self.visits[empty % BINS, turn]
            lent = filled[visited]
            least[empty[lent]] = least[visited[lent]]
            empty = empty[~lent]
        # Salted by bin, so that bins with one hash don't agree all at once.
        low = (scramble(least.reshape(-1, BINS) ^ self.salt) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        packed = low[:, ::2] << BITS | low[:, 1::2]
        return [row.tobytes().hex() if any_ else "" for row, any_ in zip(packed, some)]


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """Estimated Jaccard similarity, from 0 to 1, of the shingle sets behind pairs
    of fingerprints. Texts without words are like each other alone."""
    a, b = (np.array([side != "" for side in sides], bool) for sides in (left, right))
    digits = [np.frombuffer("".join(compress(sides, a & b)).encode(), np.uint8).reshape(-1, BINS) for sides in (left, right)]
    chance = 0.5 ** BITS
    out = np.where(a | b, 0.0, 1.0)
    out[a & b] = np.maximum(0.0, ((digits[0] == digits[1]).mean(axis=1) - chance) / (1 - chance))
    return out


def compare_texts(docs: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprint several texts of each row and compare one with the rest.

    Puts ``<name>_fingerprint`` in place of each of these columns of ``docs``, and
    adds ``near_<other>``, the likeness of ``text`` to each of ``others``. Null
    texts count as empty; every row gets its result, repeated ones too. Other
    columns stay, but for those with names of the result.
    """
    ship_package(docs.sparkSession)
    bound_batches(docs.sparkSession)
    names = [text, *others]
    made = [f"{name}_fingerprint" for name in names] + [f"near_{other}" for other in others]
    kept = [field for field in docs.schema if field.name not in {*names, *made}]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = Fingerprints()
        for batch in batches:
            prints = [maker.of([value or "" for value in batch[name].to_pylist()]) for name in names]
            near = [pa.array(likeness(prints[0], other)) for other in prints[1:]]
            yield pa.RecordBatch.from_arrays([*(batch[field.name] for field in kept), *(pa.array(p, pa.string()) for p in prints), *near],
                                             names=[*(field.name for field in kept), *made])

    kinds = [f"`{field.name}` {field.dataType.simpleString()}" for field in kept]
    kinds += [f"`{name}` {'double' if i >= len(names) else 'string'}" for i, name in enumerate(made)]
    return docs.select(*(field.name for field in kept), *names).mapInArrow(compare, ", ".join(kinds))
