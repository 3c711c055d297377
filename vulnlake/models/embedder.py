"""Text embedder adapter and a deterministic stand-in.

An embedder maps a list of texts to an ``[n, d]`` array of unit-length
vectors. The stand-in hashes the lower-cased terms (runs of letters and
digits) of a text into ``dim`` signed buckets and normalises the counts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash

TERM = re.compile(r"[^\W_]+")


@dataclass
class HashingEmbedder:
    dim: int = 256
    seed: int = 11

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim))
        for row, text in enumerate(texts):
            for term in TERM.findall((text or "").lower()):
                h = xxhash.xxh64_intdigest(term, seed=self.seed)
                out[row, h % self.dim] += 1.0 if (h >> 63) == 0 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)
