"""Vectors packed into matrices of a bounded number of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with components, none of them null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors as the rows of a matrix, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def runs(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[int, pa.Table]]:
    """A task's rows in tables of ``rows`` rows, the last one shorter, each
    with a number that no other task uses and that rises with their order."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        while len(batch):
            part = batch.slice(0, rows - size)
            held.append(part)
            size += len(part)
            batch = batch.slice(len(part))
            if size == rows:
                yield number, pa.Table.from_batches(held).combine_chunks()
                held, size, number = [], 0, number + 1
    if held:
        yield number, pa.Table.from_batches(held).combine_chunks()
