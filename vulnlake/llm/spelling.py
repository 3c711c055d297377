"""Group the spelling variants of a corpus by a frequency-vector trie.

A word's vector counts its letters by group. One inserted, deleted or replaced
letter raises at most one count by one and lowers at most one by one. Words are
therefore arranged in a trie by successive counts, and a depth-first search for
a word's neighbours may spend one surplus and one deficit on its way down. The
words of the leaves that it reaches are then compared letter by letter.

The trie's upper levels are its distribution: words with the same first counts
form one shard, and each word also visits the shards that its budget reaches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.scratch import Scratch
from vulnlake.workers import ship_package

MIN_LETTERS = 6
MIN_COUNT = 5
FORM_RATIO = 5
RUN = re.compile(r"[a-zÀ-ÿ]{%d,}" % MIN_LETTERS)

# Letters by group, in the order of the trie's levels: common ones first, so
# that the shards are alike in size. Accented letters join them by code point.
GROUPS = "eu dt iy aq n o br cs l hx m fv gw p k jz".split()
SYMBOLS = "".join(group[0] for group in GROUPS)
TO_SYMBOL = {code: SYMBOLS[code % len(SYMBOLS)] for code in range(0xC0, 0x100)} | {
    ord(letter): group[0] for group in GROUPS for letter in group}

MEMO_WORDS = 300_000
SHARD_WORDS = 20_000
PROBE_ROWS = 50_000
PAIR_BYTES = 4 << 20


def letter_counts(word: str) -> list[int]:
    symbols = word.translate(TO_SYMBOL)
    return [symbols.count(symbol) for symbol in SYMBOLS]


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word``, its occurrences ``n`` in all of ``docs``, and its letter
    ``counts``, for words that occur often enough."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def flush() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return rows

        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                # Bytes change to lower case from A to Z alone.
                held.update(RUN.findall((text.as_py() or b"").lower().decode()))
                if len(held) > MEMO_WORDS:
                    yield flush()
        yield flush()

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [letter_counts(word) for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.list_(pa.int32()))], names=["word", "n", "counts"])

    words = docs.select("text").mapInArrow(count, "word string, n long")
    return (words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)
            .mapInArrow(add_counts, "word string, n long, counts array<int>"))


def shard_depth(words: DataFrame) -> int:
    """The fewest levels that leave no shard with more than ``SHARD_WORDS`` words."""
    depth = F.explode(F.sequence(F.lit(1), F.lit(len(GROUPS))))
    sizes = (words.select("counts", depth.alias("depth")).groupBy("depth", F.slice("counts", 1, F.col("depth")))
             .count().groupBy("depth").agg(F.max("count").alias("most")))
    return sizes.agg(F.min(F.when((F.col("most") <= SHARD_WORDS) | (F.col("depth") == len(GROUPS)), F.col("depth")))).first()[0] or 1


def reachable(counts: list[int], depth: int) -> Iterator[tuple[list[int], int]]:
    """The first ``depth`` counts of the words that a search can reach, and how
    much of its budget is spent by then: nothing, the surplus, or both. The
    surplus comes first, so that of two neighbours only one finds the other."""
    top = counts[:depth]
    yield top, 0
    for more in range(depth):
        top[more] += 1
        yield top, 1
        for less in range(more + 1, depth):
            if top[less]:
                top[less] -= 1
                yield top, 2
                top[less] += 1
        top[more] -= 1


def leaves(node, counts: tuple[int, ...], level: int, spent: int) -> Iterator[tuple[list[int], int]]:
    """Depth-first search below ``node`` for leaves within the budget, each
    with what reaching it has spent."""
    if level == len(counts):
        yield node, spent
        return
    steps = [(0, spent)] + ([(1, 1)] if spent == 0 else [(-1, 2)] if spent == 1 else [])
    for change, after in steps:
        child = node.get(counts[level] + change)
        if child is not None:
            yield from leaves(child, counts, level + 1, after)


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of letters, all below code point 256."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of ``a`` and ``b`` differ by one edit; those of ``b`` are
    equally long or longer by one letter."""
    width = a.shape[1]
    same = a[:, None] == b[None, :, :width]
    if b.shape[1] == width:
        return same.sum(2, dtype=np.int32) == width - 1
    # Up to some place the letters agree, from there on with those one further.
    later = a[:, None] == b[None, :, 1:]
    ahead = np.logical_and.accumulate(same, 2).sum(2, dtype=np.int32)
    behind = np.logical_and.accumulate(later[:, :, ::-1], 2).sum(2, dtype=np.int32)
    return ahead + behind >= width


class Shard:
    """The words that share their first counts, as a trie of the further ones."""

    def __init__(self, depth: int):
        self.depth, self.root, self.words, self.times = depth, {}, [], []

    def add(self, rows: pa.Table) -> None:
        found: dict[tuple, list] = {}
        for word, n in zip(rows["word"].to_pylist(), rows["n"].to_pylist()):
            found.setdefault(tuple(letter_counts(word)), []).append(len(self.words))
            self.words.append(word)
            self.times.append(n)
        for counts, places in found.items():
            node = self.root
            for count in counts[self.depth:-1]:
                node = node.setdefault(count, {})
            node.setdefault(counts[-1], []).extend(places)

    def neighbours(self, rows: pa.Table, spent: int) -> Iterator[tuple[str, int, str, int]]:
        """Pairs of a visiting word and a word of this shard, with their counts."""
        visitors: dict[tuple, list] = {}
        for word, n in zip(rows["word"].to_pylist(), rows["n"].to_pylist()):
            visitors.setdefault(tuple(letter_counts(word)), []).append((word, n))
        for counts, guests in visitors.items():
            for leaf, total in leaves(self.root, counts, self.depth, spent):
                hosts = letters([self.words[place] for place in leaf])
                step = max(1, PAIR_BYTES // hosts.size)
                for start in range(0, len(guests), step):
                    part = guests[start:start + step]
                    met = one_apart(letters([word for word, _ in part]), hosts)
                    for i, j in zip(*map(np.ndarray.tolist, np.nonzero(met))):
                        (word, n), host = part[i], self.words[leaf[j]]
                        # Words with equal counts visit each other.
                        if total or word < host:
                            yield word, n, host, self.times[leaf[j]]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Table]]:
    """Consecutive rows of one shard and step, ``PROBE_ROWS`` or a little more at a time."""
    held, size, now = [], 0, None
    for batch in batches:
        start = 0
        for key, rows in groupby(zip(batch["shard"].to_pylist(), batch["spent"].to_pylist())):
            count = sum(1 for _ in rows)
            if held and (key != now or size >= PROBE_ROWS):
                yield *now, pa.Table.from_batches(held)
                held, size = [], 0
            held.append(batch.slice(start, count))
            start, size, now = start + count, size + count, key
    if held:
        yield *now, pa.Table.from_batches(held)


def near_words(words: DataFrame, depth: int) -> DataFrame:
    """``word``, ``near``, ``near_n``: all words one edit apart, in both directions."""

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shards, spent = [], [], []
            for place, counts in enumerate(batch["counts"].to_pylist()):
                # A word first joins its own shard (-1), then visits it and others.
                stops = [(counts[:depth], -1)] + [(top.copy(), used) for top, used in reachable(counts, depth)]
                at += [place] * len(stops)
                shards += [" ".join(map(str, top)) for top, _ in stops]
                spent += [used for _, used in stops]
            rows = batch.select(["word", "n"]).take(pa.array(at, pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.string()), pa.array(spent, pa.int32()), *rows.columns],
                                             names=["shard", "spent", "word", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = shard = None
        for key, spent, rows in blocks(batches):
            if spent < 0:
                if key != name:
                    name, shard = key, Shard(depth)
                shard.add(rows)
            elif key == name:
                found = list(shard.neighbours(rows, spent))
                word, n, near, near_n = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(word + near, pa.string()), pa.array(near + word, pa.string()),
                                                  pa.array(near_n + n, pa.int64())], names=["word", "near", "near_n"])

    # A fixed number of tasks: their work isn't in proportion to their bytes.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (words.mapInArrow(visits, "shard string, spent int, word string, n long")
            .repartition(tasks, "shard").sortWithinPartitions("shard", "spent")
            .mapInArrow(search, "word string, near string, near_n long"))


def roots_of(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word`` and the last ``root`` of its chain of forms, for words with a
    form. Each pass doubles the steps taken; a form is always commoner than
    its word, so chains end."""
    roots = scratch.keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = scratch.keep(roots.join(further, "root", "left"), "steps")
        if step.where("next is not null").isEmpty():
            return roots
        roots = scratch.keep(step.select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (text), grouped by their likely spelling.

    A word is a run of at least 6 letters (A-Z without regard to case, and
    U+00C0 to U+00FF) with at least 5 occurrences. Returns per word: ``form``,
    its commonest neighbour by one edit, if that is at least 5 times as common
    (ties: the smaller); ``root``, where following the forms ends; ``n``, its
    occurrences; ``n_near``, its neighbours; ``form_n``, those of its form.

    Null and empty texts have no words, repeated rows count each time, and other
    columns don't matter. Without words the result is empty.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    words = scratch.keep(vocabulary(docs), "words")
    near = near_words(words, shard_depth(words))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    close = F.when(-F.col("best.order") >= FORM_RATIO * F.col("n"), F.col("best"))
    known = scratch.keep(words.select("word", "n").join(best, "word", "left").select(
        "word", close["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-close["order"]).alias("form_n")), "forms")
    return known.join(roots_of(known.where("form is not null"), scratch), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
