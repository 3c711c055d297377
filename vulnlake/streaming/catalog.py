"""The catalog sync as a restartable stream over landed releases.

Each micro-batch is handled like a batch run that continues the stored
history, whatever the order in which releases arrive. Every output is written under
the micro-batch id and every input read is of earlier batch ids only, so a
replayed batch rewrites exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vulnlake.plans.catalog_job import sync_step
from vulnlake.streaming.runner import read_stream, run_until_caught_up


def catalog_sync_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str,
                        checkpoint: str, force: str = "false",
                        max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
    """Run the sync over every release landed so far, then stop. Each
    micro-batch is one :func:`~vulnlake.plans.catalog_job.sync_step` keyed
    by its batch id."""
    stream = read_stream(spark, source, schema, max_files_per_trigger, file_glob)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sync_step(spark, batch, out_dir, batch_id, force)

    run_until_caught_up(stream, on_batch, checkpoint)
