"""Word shingles of texts as sorted arrays of 48-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                np.uint64)


class WordHashes(dict):
    """Hashes of words, each computed once. Words are runs of bytes other than
    ASCII white space, with A-Z in lower case."""

    limit = 200_000

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: bytes) -> np.ndarray:
        """The distinct shingles of a text, ascending. A text of fewer words
        has one shingle, the whole sequence; one without words has none."""
        if len(self) > self.limit:
            self.clear()
        words = text.lower().split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        width = min(SHINGLE_WORDS, len(words))
        if not width:
            return hashes
        count = len(words) - width + 1
        mixed = np.full(count, width, np.uint64)
        for i in range(width):
            mixed += hashes[i:i + count] * _ODD[i]
        mixed ^= mixed >> np.uint64(31)
        mixed *= _ODD[1]
        return np.unique(mixed >> np.uint64(16))


def to_bytes(shingles: np.ndarray) -> bytes:
    """Six bytes a shingle."""
    return shingles.view(np.uint16).reshape(-1, 4)[:, :3].tobytes()


def from_bytes(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 4), np.uint16)
    out[:, :3] = np.frombuffer(packed, np.uint16).reshape(-1, 3)
    return out.view(np.uint64).ravel()


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def sketch(shingles: np.ndarray) -> bytes:
    """A bitmap of about one bit a shingle, each of which flips its bit. Two
    sets differ in at least as many elements as their bitmaps do in bits."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ, the longer folded to the other's length."""
    size = min(len(a), len(b))
    folded = [0, 0]
    for side, data in enumerate((a, b)):
        for start in range(0, len(data), size):
            folded[side] ^= int.from_bytes(data[start:start + size])
    return (folded[0] ^ folded[1]).bit_count()
