"""Fingerprints, the prefix trie of conversations and spelling variants, on small
made-up rows against brute force."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from vulnlake.llm import prefix_trie as trie
from vulnlake.llm import spelling
from vulnlake.llm.fingerprints import Fingerprints, compare_texts

TURNS = "conv_id long, turn long, role string, text string, n long, name string"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_estimate_the_similarity_of_texts(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    texts = []
    for size in [6, 20, 100, 400, 3000] * 30:
        text = [rng.choice(words) for _ in range(size)]
        kept = rng.randint(0, size)
        texts.append((" ".join(text), " ".join(text[:kept] + [rng.choice(words) for _ in range(size - kept)])))
    odd = [(None, None), ("", None), (" \n", "x"), ("one two", "ONE  two"), ("one two", "two one"), ("é" * 100_000, "é" * 100_000)]
    rows = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(texts + odd)], "doc_id long, text string, other string, near string")
    found = sorted(compare_texts(rows, "text", ["other"]).select("doc_id", "near_other", "text_fingerprint", "other_fingerprint").collect())
    exact = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in texts]
    errors = np.array([row.near_other for row in found[:len(texts)]]) - exact
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.04
    assert [row.near_other for row in found[len(texts):]] == [1, 1, 0, 1, pytest.approx(0, abs=0.15), 1]
    assert found[-6].text_fingerprint == "" and len(found[-1].text_fingerprint) == 256
    assert compare_texts(rows.limit(0), "text", ["other"]).count() == 0


def test_fingerprints_do_not_depend_on_the_batch():
    texts = [" ".join(f"{i}-{j}" for j in range(i)) for i in range(60)]
    together = Fingerprints().of(texts)
    assert together == [Fingerprints().of([text])[0] for text in texts]


def brute_trie(turns, names):
    own = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own[c])) for c in {*own, *names}}
    members, children = defaultdict(list), defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    ends = {node: ",".join(str(c) for c in sorted(found) if len(paths[c]) == len(node)) for node, found in members.items()}
    return Counter((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]), leaves[node],
                    saved[node], sha256(ends[node].encode()).hexdigest()) for node, found in members.items())


@pytest.mark.parametrize("fan_in", [2, 500])
def test_trie_equals_brute_force(spark, monkeypatch, fan_in):
    monkeypatch.setattr(trie, "TASK_TURNS", 40)
    monkeypatch.setattr(trie, "FAN_IN", fan_in)
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["a", "bé", "", None]), 1, "x")
             for c in range(120) for t in range(rng.choice([1, 2, 3, 6]))]
    turns += [(c, t, "user", "the same", 1, "x") for c in range(200, 290) for t in range(4)]  # many copies
    turns += [(300, t, "user", "long", 1, "x") for t in range(500)] + [(301, None, None, "first", 1, "x"), (301, 0, "user", None, 1, "x")]
    turns += [(None, 0, "user", "of nobody", 1, "x")]
    names = [400, 401, 5]
    found = trie.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(n,) for n in names], "conv_id long"))
    assert Counter(map(tuple, found.collect())) == brute_trie(turns, names)


def test_trie_of_nothing(spark):
    empty = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(empty).count() == 0
    assert [r.n_convs for r in trie.prefix_trie(empty, spark.createDataFrame([(7,), (9,)], "conv_id long")).collect()] == [2]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("shard_words", [5, 20_000])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, shard_words):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcdeqrstuÀé") for _ in range(rng.randint(5, 9))) for _ in range(60)] + ["a" * 3000, "a" * 3001, "abcabc", "bcabca"]
    words = []
    for stem in stems:
        for _ in range(3):
            at = rng.randrange(len(stem))
            edited = rng.choice([stem, stem[:at] + stem[at + 1:], stem[:at] + rng.choice("abé") + stem[at:], stem[:at] + "z" + stem[at + 1:]])
            words += [edited] * rng.choice([4, 5, 7, 30, 200])
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 90]).title() if i % 180 else ", ".join(words[i:i + 90]) for i in range(0, len(words), 90)] + [None, "", "1 2"]
    table = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, word string, n long")
    lower = lambda run: "".join(c.lower() if c < "\x80" else c for c in run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if counts[b] >= 5 * counts[a]}
    want = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        want.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    found = spelling.spelling_variants(table).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want and len(form) > 5
    assert spelling.spelling_variants(table.limit(0)).count() == 0
