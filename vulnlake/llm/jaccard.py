"""Join documents whose sets of word shingles have a high Jaccard similarity.

A size-aware heavy-light join. All shingles have one global order, rare ones
first. Two sets that are similar enough share an element among their first
few, and one more element gives them a second in common. Small sets therefore
meet by all pairs of their first elements, a key that few others have; large
sets, which have too many pairs, meet in the inverted lists of their first
single elements. The size between the two is the one with the least estimated
cost.

Equal sets are one class and join once. Within a list, the members are first
compared with a leader, which connects the members of a large group of near
copies in linear time; afterwards only members that are still in different
components are compared with each other. Every comparison is exact, on the
whole sets, and no list or group is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.llm.components import connected_components
from vulnlake.llm.scratch import Scratch
from vulnlake.llm.shingles import WordHashes, common, differing_bits, from_bytes, sketch, to_bytes
from vulnlake.sources.tables import read_table
from vulnlake.workers import ship_package

PERCENT = 80

# The order puts this many of the most frequent shingles last. Any choice
# gives the same links; these keep the lists short.
FREQUENT = 1 << 17
LARGEST_SMALL = 60
SPLIT_ROWS = 50_000
MARK_BITS = 24


def needed(size: int) -> int:
    """Elements that a set of this size shares with any set it links to."""
    return -(-PERCENT * size // 100)


def can_link(size: int) -> bool:
    """Whether a different set can be similar enough at all."""
    return 100 * size >= PERCENT * (size + 1)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (a 64-bit hash of the set; null if empty), the
    packed shingles and their sketch; a task writes these two only for the
    first of equal sets."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            sizes, ids, packed, sketches = [], [], [], []
            for text in batch["text"].cast(pa.binary()):
                found = hashes.shingles(text.as_py() or b"")
                data = to_bytes(found)
                set_id = xxhash.xxh3_64_intdigest(data) - (1 << 63) if data else None
                sizes.append(len(found))
                ids.append(set_id)
                new = bool(data) and set_id not in seen
                packed.append(data if new else None)
                sketches.append(sketch(found) if new else None)
                seen.add(set_id)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(packed, pa.binary()),
                 pa.array(sketches, pa.binary())], names=["doc_id", "n_shingles", "set_id", "shingles", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        build, f"doc_id {kind}, n_shingles long, set_id long, shingles binary, sketch binary")


def frequent_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order, with their counts. Each
    task reports what repeats within its own rows, which finds all that are
    frequent overall."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > 2
            return pa.RecordBatch.from_arrays([pa.array(values[often].astype(np.int64)), pa.array(counts[often])],
                                              names=["shingle", "n"])

        for batch in batches:
            for packed in batch["shingles"].to_pylist():
                held.append(from_bytes(packed))
                size += len(held[-1])
                if size > 1_500_000:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    top = (sets.select("shingles").where("shingles is not null").mapInArrow(count, "shingle long, n long")
           .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas())
    top = top.sort_values("shingle")
    return top["shingle"].to_numpy(np.uint64), top["n"].to_numpy(np.int64)


class Order:
    """The global order: other shingles by hash, then the frequent ones by count."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray):
        self.frequent = frequent
        rank = np.empty(len(counts), np.int64)
        rank[np.lexsort((frequent, counts))] = np.arange(len(counts))
        self.places = rank + (1 << 48)
        self.counts = np.sort(counts)

    def first(self, packed: bytes, extra: int) -> np.ndarray:
        """The places of the elements that a linked set must meet, and ``extra`` more."""
        shingles = from_bytes(packed)
        places = shingles.astype(np.int64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, shingles), len(self.frequent) - 1)
            hit = self.frequent[at] == shingles
            places[hit] = self.places[at[hit]]
        length = min(len(places), len(places) - needed(len(places)) + 1 + extra)
        return np.sort(np.partition(places, length - 1)[:length])

    def count(self, places: np.ndarray) -> np.ndarray:
        """How many sets hold each element, about; 1 for those not frequent."""
        if not len(self.counts):
            return np.ones(len(places), np.int64)
        return np.where(places >> 48 > 0, self.counts[np.maximum(places - (1 << 48), 0)], 1)


def small_limit(sets: DataFrame, order) -> int:
    """The size up to which sets meet by pairs of elements. Both ways cost the
    rows they write and, for each, the other sets that are likely met there."""

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, paired = np.zeros(LARGEST_SMALL + 1), np.zeros(LARGEST_SMALL + 1)
        for batch in batches:
            for packed in batch["shingles"].to_pylist():
                met = order.value.count(order.value.first(packed, 1))
                size = len(packed) // 6
                single[size] += (met[:-1] + 1).sum()
                i, j = np.triu_indices(len(met), 1)
                paired[size] += (np.minimum(met[i], met[j]) / 2 + 1).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(single))), pa.array(single), pa.array(paired)],
                                         names=["size", "single", "paired"])

    sizes = sets.where(F.col("shingles").isNotNull() & F.col("n_shingles").between(1, LARGEST_SMALL)).select("shingles")
    found = sizes.mapInArrow(cost, "size long, single double, paired double").groupBy("size").sum("single", "paired")
    single, paired = np.zeros(LARGEST_SMALL + 1), np.zeros(LARGEST_SMALL + 1)
    for size, one, two in found.collect():
        single[size], paired[size] = one, two
    totals = [paired[:x + 1].sum() + single[needed(x + 1):].sum() for x in range(LARGEST_SMALL + 1)]
    return int(np.argmin(totals))


def list_entries(sets: DataFrame, order, small: int) -> DataFrame:
    """One row per set and list: the list's key, the part of it (long lists are
    dealt over several, numbered from 1; others are part 0), the set, its size and the element's position."""

    def keys(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = len(packed) // 6
        first = order.value.first(packed, int(size <= small))
        singles = first[:-1] if size <= small else first
        key, position, met = [], [], []
        if size <= small:
            i, j = np.triu_indices(len(first), 1)
            mixed = first[i].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + first[j].astype(np.uint64)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93)
            key.append(-1 - (mixed >> np.uint64(1)).astype(np.int64))
            position.append(i)
            counts = order.value.count(first)
            met.append(np.minimum(counts[i], counts[j]))
        if size >= needed(small + 1):
            key.append(singles)
            position.append(np.arange(len(singles)))
            met.append(order.value.count(singles))
        return np.concatenate(key), np.concatenate(position), np.concatenate(met)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, columns = [], [], []
            for set_id, packed in zip(batch["set_id"].to_pylist(), batch["shingles"].to_pylist()):
                if can_link(len(packed) // 6):
                    columns.append(keys(packed))
                    ids.append(set_id)
                    sizes.append(len(packed) // 6)
            if columns:
                many = [len(key) for key, _, _ in columns]
                key, position, met = (np.concatenate(part) for part in zip(*columns))
                ids = np.repeat(np.array(ids, np.int64), many)
                part = np.where(met > SPLIT_ROWS, 1 + ids % (met // SPLIT_ROWS + 1), 0)
                place = np.repeat(np.array(sizes, np.int64), many) << 32 | position
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (key, part, ids, place)],
                                                 names=["key", "part", "set_id", "place"])

    return (sets.where("shingles is not null").select("set_id", "shingles")
            .mapInArrow(emit, "key long, part long, set_id long, place long"))


def with_leaders(entries: DataFrame) -> DataFrame:
    """Entries of lists with several sets, each with a leader of its list: in
    half of the lists the set with the fewest rare elements, which near copies
    are likely to resemble, in the others one that a hash chooses. A set alone
    in its part leads itself, as other parts of the list can hold sets."""
    spread = entries.repartition("key", "part").sortWithinPartitions("key", "part")

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([batch[name].to_numpy() for name in ("key", "part", "set_id", "place")])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            # The last list may go on in the next batch.
            last = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
            rest = rows[:, last]
            yield from leaders(rows[:, ~last])
        if rest is not None:
            yield from leaders(rest)

    def leaders(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not rows.shape[1]:
            return
        new = np.r_[True, (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])]
        number = np.cumsum(new) - 1
        several = (np.bincount(number) > 1)[number] | (rows[1] > 0)
        rows, number = rows[:, several], number[several]
        if not rows.shape[1]:
            return
        chance = (rows[2].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(8)).astype(np.int64)
        quality = np.where(rows[0] & 1, rows[3] & 0xFFFFFFFF, 0)
        order = np.lexsort((chance, quality, number))
        first = order[np.r_[True, number[order][1:] != number[order][:-1]]]
        own = first[np.cumsum(np.r_[True, number[1:] != number[:-1]]) - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rows[0], rows[2], rows[3], rows[2][own], rows[3][own])],
                                         names=["key", "set_id", "place", "leader", "leader_place"])

    return spread.mapInArrow(lead, "key long, set_id long, place long, leader long, leader_place long")


def may_link(x: Column, y: Column) -> Column:
    """Whether two sets that share an element can be similar enough, going by
    their sizes and the element's position in each (both packed in a place)."""
    size, position = (lambda c: F.shiftright(c, 32)), (lambda c: c.bitwiseAND(F.lit(0xFFFFFFFF)))
    shared = F.least(position(x), position(y)) + F.least(size(x) - position(x), size(y) - position(y))
    return 100 * shared >= PERCENT * (size(x) + size(y) - shared)


def likely_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that the sets' sketches allow to be similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [differing_bits(x, y) for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
            together = batch["size"].to_numpy()
            keep = (100 + PERCENT) * np.array(apart, np.int64) <= (100 - PERCENT) * together
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    both = pairs.join(sketches.toDF("a", "m", "x"), "a").join(sketches.toDF("b", "n", "y"), "b")
    return both.select("a", "b", (F.col("m") + F.col("n")).alias("size"), "x", "y").mapInArrow(compare, "a long, b long")


def similar_pairs(pairs: DataFrame, sets: DataFrame, sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""
    pairs = scratch.keep(likely_pairs(pairs.where("a != b").distinct(), sketches), "pairs")
    # A bitmap of fixed size (at most 2^18 rows) spares sets in no pair the shuffle.
    mark = lambda c: F.pmod(c, F.lit(1 << MARK_BITS))
    bit = lambda c: F.expr(f"shiftleft(1L, int(pmod({c}, 64)))")
    marks = (pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy(F.shiftright(mark(F.col("id")), 6).alias("word"))
             .agg(F.bit_or(bit("id")).alias("bits")))
    wanted = (sets.where("shingles is not null").select("set_id", "shingles")
              .join(F.broadcast(marks), F.shiftright(mark(F.col("set_id")), 6) == F.col("word"))
              .where(F.col("bits").bitwiseAND(bit("set_id")) != 0)
              .dropDuplicates(["set_id"]).select("set_id", "shingles"))
    wanted = scratch.keep(wanted, "wanted")
    scratch.free_shuffles()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = from_bytes(x.as_py()), from_bytes(y.as_py())
                shared = common(x, y)
                keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(wanted.toDF("a", "x"), "a").join(wanted.toDF("b", "y"), "b")
            .where(100 * F.least(F.length("x"), F.length("y")) >= PERCENT * F.greatest(F.length("x"), F.length("y"))))
    found = scratch.keep(both.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long"), "similar")
    scratch.drop(pairs, wanted)
    scratch.free_shuffles()
    return found


def open_pairs(entries: DataFrame, components: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs within a list that no link connects yet and that their sizes and
    positions allow to be similar. Members of the list's largest component are
    only compared with the others."""
    placed = (entries.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("key", "set_id", "place", F.coalesce("component", "set_id").alias("component")))
    counts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                        F.count("*").alias("parts")).where("parts > 1").select("key", "main")
    mixed = scratch.keep(placed.join(largest, "key"), "mixed")
    x, y = mixed.where("component != main").alias("x"), mixed.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id"))
    return (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & once
                   & may_link(F.col("x.place"), F.col("y.place")))
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): n_shingles and component_id,
    the smallest doc_id reachable over links.

    A document without words has an empty set and its own id. Rows with the
    same text are one class, whatever their ids. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "jaccard")
    sets = scratch.keep(shingle_sets(docs), "sets")
    sketches = scratch.keep(sets.where("sketch is not null").select("set_id", "n_shingles", "sketch")
                            .dropDuplicates(["set_id"]), "sketches")
    order = spark.sparkContext.broadcast(Order(*frequent_shingles(sets)))
    entries = scratch.keep(with_leaders(list_entries(sets, order, small_limit(sets, order))), "entries")
    scratch.free_shuffles()
    # Parts of a long list have their own leaders; these meet the list's first.
    chief = F.min(F.struct("leader", "leader_place")).over(Window.partitionBy("key")).alias("chief")
    leaders = entries.select("key", "leader", "leader_place").distinct().select(chief, "leader", "leader_place")
    stars = (entries.where(may_link(F.col("place"), F.col("leader_place"))).select("leader", "set_id")
             .union(leaders.where(may_link(F.col("chief.leader_place"), F.col("leader_place"))).select("chief.leader", "leader"))
             .toDF("a", "b"))
    links = similar_pairs(stars, sets, sketches, scratch)
    unlinked = open_pairs(entries, connected_components(links, scratch), scratch)
    more = similar_pairs(unlinked, sets, sketches, scratch)
    components = connected_components(links.union(more), scratch)

    classes = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    classes = (classes.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("set_id", "first", F.coalesce("component", "set_id").alias("component")))
    classes = scratch.keep(classes, "classes")
    labels = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = scratch.keep(classes.join(labels, "component").select("set_id", "component_id"), "named")
    return sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id and text among its columns) without those
    similar to a row that stays: one row of each group, with the smallest
    doc_id. Of a row repeated in full, one stays."""
    scratch = Scratch(docs.sparkSession, "distinct")
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    found = scratch.keep(similar_documents(docs.select(key.alias("doc_id"), "text")), "found")
    # Few rows go, so their keys are looked up instead of those of all that stay.
    gone = found.where("not doc_id <=> component_id").select("doc_id").distinct()
    twice = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    listed = scratch.keep(gone.withColumn("stays", F.lit(False)).union(
        twice.join(gone, "doc_id", "left_anti").withColumn("stays", F.lit(True))), "listed")
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", F.xxhash64("text")))
    names = listed.select(F.xxhash64("doc_id.doc_id", "doc_id.text").alias("_key"), "stays")
    once = keyed.join(names.where("stays"), "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(names, "_key", "left_anti").union(once).drop("_key")


def similar_documents_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 80% of the five-word shingles."""
    return similar_documents(read_table(spark, base_dir, "documents"))
