"""A linear-chain conditional random field over words, in NumPy.

A word's label score is the mean weight of its letter n-grams (those with a
word boundary are its prefixes and suffixes) plus a share of its lexicon
score; neighbouring labels add a transition score. Forward-backward gives
each word's label probabilities. Texts are chained into one sequence with a
fresh start at each text, and the chain is cut into equal segments that are
worked through side by side, so long and short texts cost the same per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LONGEST = 32  # letters; longer letter runs are split into several words
BUCKETS = 1 << 17
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def ngram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weight rows of the 2-, 3- and 4-grams of each word with its boundaries,
    word after word, and how many each word has. Words of similar length side
    by side take the least memory."""
    width = max(map(len, words)) + 2
    codes = np.array([f"<{word}>" for word in words], f"U{width}").view(np.uint32).reshape(len(words), width)
    found = []
    for n in (2, 3, 4):
        if width >= n:
            grams = sum(codes[:, i:width - n + 1 + i] * _MIX[i] for i in range(n)) + np.uint32(n)
            grams ^= grams >> np.uint32(15)
            found.append(np.where(codes[:, n - 1:] != 0, (grams % np.uint32(BUCKETS)).astype(np.int32), -1))
    rows = np.concatenate(found, axis=1)
    return rows[rows >= 0], np.count_nonzero(rows >= 0, axis=1)


def by_length(words: list[str], chunk: int = 4096) -> list[list[str]]:
    """``words`` in chunks of similar length."""
    words = sorted(words, key=lambda word: (len(word), word))
    return [words[i:i + chunk] for i in range(0, len(words), chunk)]


def word_means(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(count) - count, axis=0) / count[:, None]


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray       # bucket x label
    transitions: np.ndarray   # label x label, log scale
    lexicon: dict[str, np.ndarray]
    lexicon_share: float

    def lexicon_scores(self, words: list[str]) -> np.ndarray:
        unknown = np.zeros(len(self.labels), np.float32)
        return np.array([self.lexicon.get(word, unknown) for word in words], np.float32)

    def scores(self, words: list[str]) -> np.ndarray:
        rows, count = ngram_buckets(words)
        return word_means(self.weights[rows], count) + self.lexicon_share * self.lexicon_scores(words)


def forward_backward(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray):
    """Label probabilities of each word, and the expected label pairs over all
    neighbours. ``starts`` marks words that begin a text."""
    n, k = scores.shape
    length = int(np.ceil(np.sqrt(n)))
    segments = -(-n // length)
    emit = np.ones((segments * length, k))
    emit[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    fresh = np.ones(segments * length, bool)
    fresh[:n] = starts
    emit, fresh = emit.reshape(segments, length, k), fresh.reshape(segments, length)
    step = np.exp(transitions - transitions.max())
    flat = np.full((k, k), 1.0 / k)

    # What a whole segment does to the vector that enters it.
    whole = np.broadcast_to(np.eye(k), (segments, k, k))
    for i in range(length):
        whole = np.where(fresh[:, i, None, None], whole @ flat, whole @ step) * emit[:, i, None, :]
        whole = whole / whole.max(axis=(1, 2), keepdims=True)
    enter, leave = np.ones((segments, k)), np.ones((segments, k))
    for s in range(1, segments):
        enter[s] = enter[s - 1] @ whole[s - 1]
        enter[s] /= enter[s].sum()
        leave[-s - 1] = whole[-s] @ leave[-s]
        leave[-s - 1] /= leave[-s - 1].sum()

    before, after = np.empty_like(emit), np.empty_like(emit)  # vectors just before and after each word
    a, b = enter, leave
    for i in range(length):
        a = np.where(fresh[:, i, None], 1.0 / k, a @ step)
        before[:, i] = a
        a = a * emit[:, i]
        a = a / a.sum(axis=1, keepdims=True)
    for i in reversed(range(length)):
        after[:, i] = b
        b = b * emit[:, i]
        b = np.where(fresh[:, i, None], 1.0, b @ step.T)
        b = b / b.sum(axis=1, keepdims=True)
    emit, before, after = (x.reshape(-1, k)[:n] for x in (emit, before, after))
    chance = before * emit * after
    chance /= chance.sum(axis=1, keepdims=True)

    left, right = (before * emit)[:-1], (emit * after)[1:]
    norm = np.einsum("ti,ij,tj->t", left, step, right, optimize=True)
    joined = ~starts[1:] & (norm > 0)
    weight = np.where(joined, 1.0 / np.where(norm > 0, norm, 1.0), 0.0)
    pairs = step * ((left * weight[:, None]).T @ right)
    return chance, pairs


def train(texts: list[list[tuple[str, int]]], labels: list[str], lexicon: dict[str, np.ndarray],
          passes: int = 60, rate: float = 0.3, decay: float = 1e-4) -> Model:
    """Fit weights and transitions to texts of (word, label number) by
    gradient ascent on the log likelihood, with Adam's step sizes."""
    k = len(labels)
    model = Model(labels, np.zeros((BUCKETS, k)), np.zeros((k, k)), lexicon, 1.0)
    chain = [pair for text in texts for pair in text]
    if not chain or k == 1:
        return model
    chunks = by_length({word for word, _ in chain})
    types = [word for chunk in chunks for word in chunk]
    number = {word: i for i, word in enumerate(types)}
    place = np.array([number[word] for word, _ in chain])
    gold = np.array([label for _, label in chain])
    starts = np.zeros(len(chain), bool)
    starts[np.cumsum([0, *(len(t) for t in texts if t)])[:-1]] = True
    rows, count = (np.concatenate(part) for part in zip(*map(ngram_buckets, chunks)))
    known = model.lexicon_scores(types)
    used, rows = np.unique(rows, return_inverse=True)
    truth = np.eye(k)[gold]
    seen = np.zeros((k, k))
    np.add.at(seen, (gold[:-1][~starts[1:]], gold[1:][~starts[1:]]), 1)

    params = [np.zeros((len(used), k)), np.zeros((k, k)), np.ones(1)]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for turn in range(1, passes + 1):
        by_type = word_means(params[0][rows], count) + params[2] * known
        chance, pairs = forward_backward(by_type[place], starts, params[1])
        missing = truth - chance
        per_type = np.stack([np.bincount(place, missing[:, j], len(types)) for j in range(k)], axis=1)
        spread = np.repeat(per_type / count[:, None], count, axis=0)
        grams = np.stack([np.bincount(rows, spread[:, j], len(used)) for j in range(k)], axis=1)
        slopes = [grams, seen - pairs, np.array([(per_type * known).sum()])]
        for i, slope in enumerate(slopes):
            slope = slope / len(chain) - decay * params[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            params[i] = params[i] + rate * (mean[i] / (1 - 0.9**turn)) / (np.sqrt(square[i] / (1 - 0.99**turn)) + 1e-7)
    model.weights[used] = params[0]
    model.weights = model.weights.astype(np.float32)
    model.transitions, model.lexicon_share = params[1], float(params[2][0])
    return model
