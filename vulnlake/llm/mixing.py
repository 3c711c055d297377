"""Mix document sources to target weights by capped water-filling.

The mix wants a given number of words. Each source gets a share of them in
proportion to its weight, but no source is repeated more than a maximum
number of epochs: sources above that are clamped, and what they cannot give
is dealt to the others by weight, until no source is above its limit. A
target then means so many whole repetitions of a source and a fraction of
one more, which takes documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.llm.scratch import Scratch
from vulnlake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

# A source's documents fall into 4096 buckets by the top bits of their draw.
# Only the bucket in which a fraction ends is put in order.
BUCKET_SHIFT = 52


def word_count(text: Column) -> Column:
    """Words of a text as a long; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int, *key: Column) -> Column:
    """A row's place in the random order: the same for the same key and seed."""
    return F.xxhash64(F.lit(seed), *key)


def ordinals(df: DataFrame, column: str, name: str, scratch: Scratch) -> DataFrame:
    """Number the rows from 0 by ``column``, null last. The rows stay spread
    over range partitions; only the partitions' row counts meet in one task."""
    order = F.asc_nulls_last(column)
    ranged = scratch.keep(df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()), "ranged")
    before = ranged.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1
    return ranged.withColumn("_place", place).join(before, "_part").select(
        *df.columns, (F.col("_before") + F.col("_place")).alias(name))


def fill_targets(sources: DataFrame, words: float, max_epochs: float) -> DataFrame:
    """Add ``target``: the words that each source gives to a mix of ``words``.

    ``sources`` has ``source_size`` and ``weight`` per source, the weight null
    or at most 0 for a source to leave out. Each pass finds the level (words
    per unit of weight) at which the sources not yet clamped use up what the
    clamped ones leave. It only rises, so sources once clamped stay so.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = limit <= weight * F.lit(level)
        now = sources.agg(F.count(F.when(full, 1)), F.sum(F.when(full, limit)), F.sum(F.when(~full, weight))).first()
        if now[0] == clamped or not now[2]:
            break
        clamped, level = now[0], (words - (now[1] or 0.0)) / now[2]
    return sources.withColumn("target", F.least(limit, weight * F.lit(level)))


def plan_mix(sized: DataFrame, weights: DataFrame, share: float, max_epochs: float, scratch: Scratch) -> DataFrame:
    """One row per source: its size, weight and target, how many ``whole``
    times each of its documents is taken, and the ``cutoff``: documents whose
    draw is not above it are taken once more.

    ``sized`` has ``source``, ``size`` and ``draw`` per document, ``weights``
    has ``source`` and ``weight``. A fraction ends at the document boundary
    nearest to the target, so a source misses it by at most half a document.
    """
    buckets = scratch.keep(sized.groupBy("source", F.shiftright("draw", BUCKET_SHIFT).alias("bucket"))
                           .agg(F.sum("size").alias("size")), "buckets")
    sources = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = scratch.keep(sources.join(weights.withColumnRenamed("source", "_named"),
                                        F.col("source").eqNullSafe(F.col("_named")), "left").drop("_named"), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    size, target = F.col("source_size"), F.col("target")
    whole = F.when(size > 0, F.floor(target / size)).otherwise(0)
    sources = scratch.keep(fill_targets(sources, share * total, max_epochs).withColumn("whole", whole)
                           .withColumn("rest", target - F.col("whole") * size), "targets")

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    ahead = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
    placed = buckets.withColumn("ahead", ahead)
    edges = (placed.join(sources, same(placed, sources))
             .where("rest > 0 and ahead < rest and ahead + size >= rest")
             .select(placed["source"], "bucket", (F.col("rest") - F.col("ahead")).alias("left")))
    edges = scratch.keep(edges, "edges")
    inside = (sized.join(edges, same(sized, edges) & (F.shiftright("draw", BUCKET_SHIFT) == edges["bucket"]))
              .groupBy(sized["source"], "bucket", "left", "draw").agg(F.sum("size").alias("size")))
    middle = F.sum("size").over(Window.partitionBy("source").orderBy("draw")) - F.col("size") / 2
    last = inside.withColumn("middle", middle).groupBy("source", "bucket").agg(
        F.max(F.when(F.col("middle") <= F.col("left"), F.col("draw"))).alias("last"))
    # No document of the bucket fits: the cutoff lies just below the bucket.
    below = F.shiftleft("bucket", BUCKET_SHIFT) - 1
    cutoffs = last.select(F.col("source").alias("_named"), F.coalesce("last", F.when(
        F.col("bucket") > -(1 << 63 - BUCKET_SHIFT), below)).alias("cutoff"))
    return scratch.keep(sources.join(cutoffs, F.col("source").eqNullSafe(F.col("_named")), "left")
                        .select("source", "source_size", "weight", "target", "whole", "cutoff"), "plan")


def times_taken(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's source row and ``times``, how often the mix takes it."""
    plan = plan.withColumnRenamed("source", "_named")
    once_more = F.coalesce(F.col("draw") <= F.col("cutoff"), F.lit(False)).cast("long")
    return (documents.join(plan, documents["source"].eqNullSafe(F.col("_named")))
            .withColumn("times", F.col("whole") + once_more).drop("_named", "whole", "cutoff"))


def cycled_weights(sources: DataFrame, cycle: list[float], scratch: Scratch) -> DataFrame:
    """Weights for the distinct sources in code-point order, null last, from a
    short list that repeats."""
    place = F.col("place") % len(cycle) + 1
    return ordinals(sources.select("source").distinct(), "source", "place", scratch).select(
        "source", F.element_at(F.array(*map(F.lit, cycle)), place.cast("int")).alias("weight"))


def _planned(docs: DataFrame, share: float, max_epochs: float, cycle: list[float], seed: int):
    scratch = Scratch(docs.sparkSession, "mix")
    sized = scratch.keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                     draw(seed, F.col("doc_id")).alias("draw")), "sized")
    return sized, plan_mix(sized, cycled_weights(sized, cycle, scratch), share, max_epochs, scratch)


def mix_report(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
               cycle: list[float] = (5.0, 2.0, 1.0), seed: int = 17) -> DataFrame:
    """Per document of ``docs`` (doc_id, text, source): its size in words, its
    source's size, weight and target, and the words the mix takes from it.

    Null text counts as empty; null sources form one source. Rows with the
    same doc_id share their draw and are taken equally often. An empty table
    gives an empty report.
    """
    sized, plan = _planned(docs, share, max_epochs, list(cycle), seed)
    return times_taken(sized, plan).select("doc_id", "source", "size", "source_size", "weight", "target", "times",
                                           (F.col("times") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
                  cycle: list[float] = (5.0, 2.0, 1.0), seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    _, plan = _planned(docs, share, max_epochs, list(cycle), seed)
    own = F.struct(*docs.columns).alias("_row")
    rows = docs.select(own, "source", draw(seed, F.col("doc_id")).alias("draw"))
    return (times_taken(rows, plan).where("times > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("_copy")).select("_row.*"))


def source_mix_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all documents takes: 150% of all words, by source weights
    5, 2 and 1 in turn, no source more than twice."""
    return mix_report(read_table(spark, base_dir, "documents"))
