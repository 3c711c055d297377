"""Current row of each entity in a change history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(history: DataFrame, keys: Sequence[str],
                   order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (put the newest first).

    ``row_number() == 1`` over a key-partitioned window is planned as a
    per-partition group limit, so only one candidate per key and partition
    survives before the sort. Callers must make ``order`` total (end it with
    enough columns) so that ties resolve the same way on every run.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (history.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))
