"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors of a cosine of at least c lie no further apart than
epsilon = sqrt(2 - 2c). Vectors are projected on their leading principal
axes, which never lengthens a distance, and sorted by the grid cells of
width epsilon they fall in. The sorted sequence is cut into blocks. Starting
from the whole sequence joined with itself, pairs of intervals are split into
pairs of their parts, and those whose bounding boxes are more than epsilon
apart are skipped. What remains are pairs of blocks, compared by one exact
matrix product each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.components import connected_components
from vulnlake.llm.mixing import ordinals
from vulnlake.llm.scratch import Scratch
from vulnlake.llm.tiles import matrix, runs, usable
from vulnlake.sources.tables import read_table
from vulnlake.workers import ship_package

AXES = 8
SAMPLE_ROWS = 4096  # for the axes only, which decide speed and not results
BLOCK_ROWS = 4096
SPLIT_BITS = 4      # an interval has 16 parts
STRIP_ROWS = 512


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The leading axes (as columns) of a bounded sample, chosen by hash."""
    sample = vectors.orderBy("node").limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return np.zeros((1, AXES))
    rows = unit(matrix(sample))
    _, _, axes = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)
    out = np.zeros((rows.shape[1], AXES))
    out[:, :min(AXES, len(axes))] = axes[:AXES].T
    return out


def grid_order(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Vectors sorted by grid cell over range partitions. The exact place on
    the first axis and the node break ties, so that a crowded cell can spread."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = unit(matrix(batch["embedding"]))
                width = min(rows.shape[1], len(axes))
                spots = rows[:, :width] @ axes[:width]
                cells = np.floor(spots / epsilon).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(spots)), pa.array(list(cells))],
                    names=[*batch.schema.names, "spots", "cells"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.mapInArrow(place, f"node long, embedding {kind}, copies long, spots array<double>, cells array<long>")
    order = [F.size("embedding"), "cells", F.element_at("spots", 1), "node"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order)


def blocks_of(ordered: DataFrame) -> DataFrame:
    """The sequence in blocks, with the bounds of each on every axis."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, table in runs(batches, BLOCK_ROWS):
            spots = np.stack(table["spots"].to_numpy())
            columns = [table[name].to_numpy().tobytes() for name in ("node", "copies")]
            sizes = table["embedding"].combine_chunks()
            sizes = (sizes.chunk(0) if isinstance(sizes, pa.ChunkedArray) else sizes)
            data = sizes.flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (number, spots.min(axis=0), spots.max(axis=0), *columns,
                                         sizes.value_lengths().to_numpy().astype(np.int32).tobytes(),
                                         data.dtype.char, data.tobytes())],
                names=["number", "low", "high", "nodes", "copies", "sizes", "kind", "data"])

    return ordered.mapInArrow(cut, "number long, low array<double>, high array<double>, nodes binary, copies binary, "
                                   "sizes binary, kind string, data binary")


def near_intervals(boxes: DataFrame, count: int, epsilon: float) -> DataFrame:
    """Pairs (a, b), a <= b, of blocks that may hold vectors within epsilon."""
    def level(shift: int) -> DataFrame:
        bounds = [f(F.element_at(c, i + 1)).alias(f"{c}{i}") for c, f in (("low", F.min), ("high", F.max))
                  for i in range(AXES)]
        return boxes.groupBy(F.shiftright("block", shift).alias("id")).agg(*bounds)

    def side(nodes: DataFrame, name: str) -> DataFrame:
        return nodes.select(F.col("id").alias(name), F.shiftright("id", SPLIT_BITS).alias(f"{name}_up"),
                            *(F.col(c).alias(f"{name}_{c}") for c in nodes.columns if c != "id"))

    shift = SPLIT_BITS * max(1, -(-(count - 1).bit_length() // SPLIT_BITS))
    pairs = boxes.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    while shift:
        shift -= SPLIT_BITS
        nodes = level(shift)
        gaps = [F.greatest(F.lit(0.0), F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}"))
                for i in range(AXES)]
        near = reduce(lambda x, y: x + y, (gap * gap for gap in gaps)) <= epsilon * epsilon * (1 + 1e-9)
        pairs = (pairs.toDF("a_up", "b_up").join(side(nodes, "a"), "a_up").join(side(nodes, "b"), "b_up")
                 .where((F.col("a") <= F.col("b")) & near).select("a", "b"))
    return pairs


def _read(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.frombuffer(row[f"{side}_sizes"], np.int32)
    data = np.frombuffer(row[f"{side}_data"], row[f"{side}_kind"])
    rows = np.zeros((len(sizes), sizes.max()))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = data
    return (np.frombuffer(row[f"{side}_nodes"], np.int64), np.frombuffer(row[f"{side}_copies"], np.int64), sizes, unit(rows))


def _groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a table of links between rows and columns: the smallest row that each
    row and each column is connected with."""
    rows, previous = np.arange(linked.shape[0]), None
    while previous is None or (rows != previous).any():
        previous = rows
        columns = np.where(linked, rows[:, None], len(rows)).min(axis=0)
        rows = np.minimum(rows, np.where(linked, columns, len(rows)).min(axis=1))
    return rows, columns


def join_blocks(pairs: DataFrame, blocks: DataFrame, cosine: float) -> DataFrame:
    """Compare each pair of blocks. Returns, for vectors with a link in it,
    their node, the number of vectors linked and another node they are
    connected with: as many rows as vectors, not as links."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                (nodes, copies, sizes, x), (others, theirs, lengths, y) = _read(row, "a"), _read(row, "b")
                width, same = min(x.shape[1], y.shape[1]), row["a"] == row["b"]
                for start in range(0, len(x), STRIP_ROWS):
                    strip = slice(start, start + STRIP_ROWS)
                    linked = (x[strip, :width] @ y[:, :width].T >= cosine) & (sizes[strip, None] == lengths)
                    if same:
                        linked &= np.arange(start, start + len(linked))[:, None] != np.arange(len(y))
                    up, across = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                    if not len(up):
                        continue
                    linked = linked[np.ix_(up, across)]
                    own = nodes[strip][up]
                    rows, columns = _groups(linked)
                    # A block with itself has each link twice, once for either end.
                    back = np.zeros(len(across), np.int64) if same else linked.T.astype(np.int64) @ copies[strip][up]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in (
                            (own, others[across]), (linked.astype(np.int64) @ theirs[across], back),
                            (own[rows], own[columns]))], names=["node", "links", "other"])

    def side(name: str) -> DataFrame:
        return blocks.select(F.col("block").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in
                                                          ("nodes", "copies", "sizes", "kind", "data")))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "node long, links long, other long")


def linked_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): n_links, component_id and kept.

    Equal vectors are compared once and counted as often as they occur.
    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, and vectors of different length not with each other.
    An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scratch, epsilon = Scratch(spark, "vectors"), float(np.sqrt(2 - 2 * cosine))
    able = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = scratch.keep(vectors.select("vec_id", "embedding", F.when(able, F.xxhash64("embedding")).alias("node")), "rows")
    classes = scratch.keep(rows.where("node is not null").groupBy("node", "embedding")
                           .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first")), "classes")
    distinct = classes.select("node", "embedding", "copies")
    blocks = scratch.keep(blocks_of(grid_order(distinct, principal_axes(distinct), epsilon)), "blocks")
    numbered = scratch.keep(ordinals(blocks.select("number", "low", "high"), "number", "block", scratch), "boxes")
    pairs = scratch.keep(near_intervals(numbered, blocks.count(), epsilon), "pairs")
    found = scratch.keep(join_blocks(pairs, blocks.join(numbered.select("number", "block"), "number"), cosine), "links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "other"), scratch)
    placed = scratch.keep(classes.select("node", "copies", "first").join(links, "node", "left").join(components, "node", "left")
                          .select("node", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                                  F.coalesce("component", "node").alias("component")), "placed")
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = scratch.keep(placed.join(smallest, "component").select("node", "n_links", "component_id"), "named")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def near_vectors_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"))
