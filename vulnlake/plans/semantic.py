"""Dense-embedding catalog search with a caller-supplied text embedder.

Both sides are embedded in Arrow tasks and packed into tiles. Every
query tile meets every entry tile in one matrix product, which keeps each
query's k best of that tile; these short lists are then merged. No side is
held whole in one place, and the result is exact at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.models.embedder import HashingEmbedder
from vulnlake.plans.catalog import CatalogRun
from vulnlake.session import materialize
from vulnlake.sources.tables import read_table
from vulnlake.workers import ship_package

KEYS = ["source_id", "weakness_id"]
TILE_ROWS = 4096
STRIP_ROWS = 256


def embedded_tiles(df: DataFrame, keys: list[str], text: str, embedder) -> DataFrame:
    """The texts of ``df`` as matrices of unit vectors, one row of the result
    for up to ``TILE_ROWS`` texts: ``keys`` as arrays and ``data``."""
    ship_package(df.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TILE_ROWS):
                rows = pa.Table.from_batches([batch.slice(start, TILE_ROWS)]).sort_by([(key, "ascending") for key in keys])
                vectors = np.stack(embedder([value or "" for value in rows[text].to_pylist()])).astype(float)
                names = [pa.array([rows[key].to_pylist()], pa.list_(rows.schema.field(key).type)) for key in keys]
                yield pa.RecordBatch.from_arrays([*names, pa.array([vectors.tobytes()])], names=[*keys, "data"])

    lists = ", ".join(f"{key} array<{df.schema[key].dataType.simpleString()}>" for key in keys)
    return df.select(*keys, text).mapInArrow(pack, f"{lists}, data binary")


def best_of_tile(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest positive whole scores of each row,
    ties to the smaller column."""
    width = scores.shape[1]
    order = scores * width + np.arange(width)[::-1]
    columns = np.argpartition(order, -k, axis=1)[:, -k:] if width > k else np.broadcast_to(np.arange(width), scores.shape)
    rows = np.repeat(np.arange(len(scores)), columns.shape[1])
    columns = columns.ravel()
    positive = scores[rows, columns] > 0
    return rows[positive], columns[positive]


def semantic_search(queries: DataFrame, silver: DataFrame, k: int = 10, embedder=None) -> DataFrame:
    """Top-``k`` entries per query by cosine of dense embeddings, exact at any
    size; ties go to the smaller (source_id, weakness_id)."""
    embedder = embedder or HashingEmbedder()
    entries = materialize(embedded_tiles(silver, KEYS, "search_text", embedder)
                          .withColumn("number", F.monotonically_increasing_id()), "semantic-entries")
    # One narrow row per tile, so one task can number them.
    numbers = entries.select("number", (F.row_number().over(Window.orderBy("number")) - 1).cast("long").alias("shard"))
    last = F.lit(max(entries.count(), 1) - 1).cast("long")
    # Each query tile is sent to every entry tile.
    asked = embedded_tiles(queries.where("query_text is not null"), ["query_id"], "query_text", embedder).withColumn(
        "tile", F.monotonically_increasing_id()).select(
        "query_id", "tile", F.col("data").alias("asked"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("shard"))
    # Tiles are far larger in memory than in their files, by which Spark would
    # judge them small enough to pass through the driver.
    pairs = asked.hint("shuffle_merge").join(entries.join(F.broadcast(numbers), "number").drop("number"), "shard")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.array(row["query_id"], np.int64)
                x = np.frombuffer(row["asked"]).reshape(len(ids), -1)
                y = np.frombuffer(row["data"]).reshape(len(row["weakness_id"]), -1)
                names = [pa.array(row[key], pa.string()) for key in KEYS]
                for start in range(0, len(x), STRIP_ROWS):
                    # Whole millionths, so that equal scores are equal in every tile.
                    scores = np.rint(x[start:start + STRIP_ROWS] @ y.T * 1e6).astype(np.int64)
                    at, found = best_of_tile(scores, k)
                    columns = {"query_id": ids[start + at], "tile": np.full(len(at), row["tile"]), "place": start + at,
                               "score": scores[at, found] / 1e6} | {key: name.take(pa.array(found)) for key, name in zip(KEYS, names)}
                    yield pa.RecordBatch.from_pydict(columns)

    # Requests that share an id are answered each on its own.
    order = Window.partitionBy("query_id", "tile", "place").orderBy(F.desc("score"), *KEYS)
    hits = (pairs.mapInArrow(multiply, "query_id long, tile long, place long, score double, source_id string, weakness_id string")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return hits.join(silver.select(*KEYS, "title"), KEYS, "left").select(
        "query_id", F.col("rank").cast("int").alias("rank"), "score", *KEYS, "title")


def semantic_search_model_query(spark: SparkSession, base_dir: str) -> DataFrame:
    silver = CatalogRun(read_table(spark, base_dir, "catalog_releases"), materialize=True).silver
    return semantic_search(read_table(spark, base_dir, "search_requests"), silver)
