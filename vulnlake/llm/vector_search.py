"""Exact top-k search by tiled matrix products.

Queries and candidates are packed into tiles. Every query tile meets every
candidate tile in one matrix product, which keeps each query's k best alone.
These short lists are merged in two steps, first within each task and then
over all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.llm.mixing import ordinals
from vulnlake.llm.scratch import Scratch
from vulnlake.llm.tiles import matrix, runs, usable
from vulnlake.sources.tables import read_table
from vulnlake.workers import ship_package

TILE_ROWS = 8192
STRIP_ROWS = 256
LEVELS = 256
EXACT = 1 << 53


def quantized(vectors: np.ndarray) -> np.ndarray:
    """Whole-number components floor(256 x), held as doubles."""
    return np.floor(LEVELS * vectors)


def scores_of(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Integer inner products. Doubles hold them exactly unless components are
    huge; Python's integers then take over, and scores beyond a long are cut
    to its limits."""
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * x.shape[1] < EXACT:
        return (x @ y.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    limit = (1 << 63) - 1
    return np.clip(whole(x) @ whole(y).T, -limit, limit).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k best scores, ties to the smaller id; the
    columns must ascend by id. The lowest long marks pairs that don't count."""
    none = np.iinfo(np.int64).min
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        above = scores > least
        level = scores == least
        chosen = above | level & (level.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    else:
        chosen = np.ones(scores.shape, bool)
    return np.nonzero(chosen & (scores != none))


def tiles_of(vectors: DataFrame, rows: int) -> DataFrame:
    """vec_id and embedding in tiles of one vector length, rows ascending by id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, table in runs(batches, rows):
            table = table.sort_by("vec_id")
            values = matrix(table["embedding"].combine_chunks())
            sizes = table["size"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (number, table["vec_id"].to_numpy().tobytes(), sizes.astype(np.int64).tobytes(),
                                         values.shape[1], values.astype(np.float32).tobytes()
                                         if (values == values.astype(np.float32)).all() else values.tobytes())],
                names=["number", "ids", "sizes", "width", "data"])

    return vectors.select("vec_id", "embedding", F.size("embedding").alias("size")).mapInArrow(
        cut, "number long, ids binary, sizes binary, width long, data binary")


def _read(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, sizes = (np.frombuffer(row[f"{side}_{name}"], np.int64) for name in ("ids", "sizes"))
    count = len(ids) * row[f"{side}_width"]
    data = np.frombuffer(row[f"{side}_data"], np.float32 if len(row[f"{side}_data"]) == 4 * count else np.float64)
    return ids, sizes, quantized(data.reshape(len(ids), -1).astype(np.float64))


def top_matches(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query`` names,
    its k best other rows: query_id, rank, vec_id, score.

    Vectors that are null, empty or hold null or non-finite components take no
    part; vectors of another length are no candidates. A row repeated in full
    counts once, and rows with the query's id are its own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "search")
    rows = scratch.keep(vectors.select("vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                        .distinct(), "rows")
    shards = scratch.keep(tiles_of(rows, TILE_ROWS), "shards")
    numbers = scratch.keep(ordinals(shards.select("number"), "number", "shard", scratch), "numbers")
    count = numbers.count()

    def side(tiles: DataFrame, name: str) -> DataFrame:
        return tiles.select(*(F.col(c).alias(f"{name}_{c}") for c in ("ids", "sizes", "width", "data")),
                            *(c for c in tiles.columns if c == "shard"))

    # Each query tile is sent to every shard.
    queries = side(tiles_of(rows.where(is_query), TILE_ROWS), "q").withColumn(
        "shard", F.explode(F.sequence(*(F.lit(x).cast("long") for x in (0, max(count, 1) - 1)))))
    pairs = queries.join(side(shards.join(numbers, "number"), "c"), "shard")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                (asked, lengths, x), (ids, sizes, y) = _read(row, "q"), _read(row, "c")
                width = min(x.shape[1], y.shape[1])
                for start in range(0, len(x), STRIP_ROWS):
                    strip = slice(start, start + STRIP_ROWS)
                    scores = scores_of(x[strip, :width], y[:, :width])
                    scores[(asked[strip, None] == ids) | (lengths[strip, None] != sizes)] = np.iinfo(np.int64).min
                    at, found = best(scores, ids, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (asked[strip][at], ids[found], scores[at, found])],
                        names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    lists = pairs.mapInArrow(multiply, "query_id long, vec_id long, score long")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def top_matches_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return top_matches(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
