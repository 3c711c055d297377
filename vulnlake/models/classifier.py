"""Code classifier adapter and a deterministic NumPy stand-in.

An adapter provides:

* ``tokenize(code) -> list[str]``: all tokens, between two boundary markers;
* ``max_length``: the most tokens the model takes at once;
* ``embed(tokens) -> array[n, d]``: input embeddings;
* ``forward(x) -> (logits[c], attention[layers, heads, n])``: class logits
  and the attention paid by the first position to every token;
* ``loss_gradient(x) -> array[n, d]``: gradient of ``-log(p_vulnerable +
  1e-8)`` with respect to the input embeddings;
* ``baseline(kind, n) -> array[n, d]`` for integrated gradients (``zero``,
  ``mask`` or ``pad``).

The stand-in embeds tokens by hashing into a fixed random table, pools them
with a learned-looking token gate and classifies with a linear head; its
gradient is analytic, so attributions are exact for the stand-in.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import xxhash

BOS, EOS, MASK, PAD = "<s>", "</s>", "<mask>", "<pad>"
SUBWORD = "##"
WORD = re.compile(r"\w+|[^\w\s]", re.UNICODE)


@dataclass
class StandInClassifier:
    """Deterministic two-class stand-in model (class 1 = vulnerable)."""

    dim: int = 32
    buckets: int = 4096
    heads: int = 2
    layers: int = 2
    max_length: int = 512
    piece: int = 6
    seed: int = 7
    _w: dict = field(default=None, repr=False)

    def _weights(self) -> dict:
        if self._w is None:
            rng = np.random.default_rng(self.seed)
            d = self.dim
            self._w = {
                "table": rng.normal(0, 1 / np.sqrt(d), (self.buckets, d)),
                "pos": rng.normal(0, 0.1 / np.sqrt(d), (self.max_length, d)),
                "gate": rng.normal(0, 1, (self.layers, self.heads, d)),
                "value": rng.normal(0, 1 / np.sqrt(d), (d, d)),
                "head": rng.normal(0, 1, (2, d)),
            }
        return self._w

    # ---------------------------------------------------------- tokens
    def tokenize(self, code: str) -> list[str]:
        tokens = [BOS]
        for word in WORD.findall(code or ""):
            pieces = [word[i:i + self.piece] for i in range(0, len(word), self.piece)]
            tokens.append(pieces[0])
            tokens.extend(SUBWORD + p for p in pieces[1:])
        tokens.append(EOS)
        return tokens

    def _bucket(self, token: str) -> int:
        return xxhash.xxh64_intdigest(token.lower(), seed=self.seed) % self.buckets

    def embed(self, tokens: list[str]) -> np.ndarray:
        w = self._weights()
        ids = np.fromiter((self._bucket(t) for t in tokens), dtype=np.int64, count=len(tokens))
        return w["table"][ids] + w["pos"][: len(tokens)]

    def baseline(self, kind: str, n: int) -> np.ndarray:
        if kind == "zero":
            return np.zeros((n, self.dim))
        if kind in ("mask", "pad"):
            return self.embed([MASK if kind == "mask" else PAD] * n)
        raise ValueError(f"unknown baseline {kind!r}")

    # ---------------------------------------------------------- model
    def _gates(self, x: np.ndarray) -> np.ndarray:
        """Attention of the first position over tokens: [..., layers, heads, n]."""
        g = self._weights()["gate"]
        s = np.swapaxes(x @ g.reshape(-1, self.dim).T, -1, -2) / np.sqrt(self.dim)   # [..., L*H, n]
        s = s.reshape(s.shape[:-2] + g.shape[:2] + s.shape[-1:])
        s = s - s.max(axis=-1, keepdims=True)
        e = np.exp(s)
        return e / e.sum(axis=-1, keepdims=True)

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self._weights()
        a = self._gates(x)
        weights = a.mean(axis=(0, 1))                       # [n]
        pooled = np.tanh((weights @ x) @ w["value"])         # [d]
        return w["head"] @ pooled, a

    def loss_gradient(self, x: np.ndarray) -> np.ndarray:
        """Analytic d/dx of -log(p1 + 1e-8) for ``x`` of shape [n, d] or a
        stack [s, n, d] of inputs (one gradient per stacked input)."""
        w = self._weights()
        a = self._gates(x)                                   # [..., L, H, n]
        lh = a.shape[-3] * a.shape[-2]
        weights = a.mean(axis=(-3, -2))                      # [..., n]
        m = np.einsum("...n,...nd->...d", weights, x)        # [..., d]
        pooled = np.tanh(m @ w["value"])                     # [..., d]
        logits = pooled @ w["head"].T                        # [..., 2]
        p = np.exp(logits - logits.max(axis=-1, keepdims=True))
        p = p / p.sum(axis=-1, keepdims=True)
        onehot = np.array([0.0, 1.0])
        dl_dlogits = -(p[..., 1:2] / (p[..., 1:2] + 1e-8)) * (onehot - p)
        dl_dpooled = dl_dlogits @ w["head"]                  # [..., d]
        dl_dm = (dl_dpooled * (1 - pooled ** 2)) @ w["value"].T
        # m = sum_i weights_i x_i with weights the mean over (layer, head) of
        # softmax(gate . x_i / sqrt(d)): a direct term plus one through the gates.
        grad = weights[..., :, None] * dl_dm[..., None, :]
        xm = np.einsum("...nd,...d->...n", x, dl_dm)         # [..., n]
        centred = xm[..., None, None, :] - np.einsum("...lhn,...n->...lh", a, xm)[..., None]
        c = (a * centred / lh).reshape(a.shape[:-3] + (lh, a.shape[-1]))   # [..., L*H, n]
        gates = w["gate"].reshape(lh, self.dim) / np.sqrt(self.dim)
        grad += np.swapaxes(c, -1, -2) @ gates
        return grad


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max())
    return e / e.sum()
