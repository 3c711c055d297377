"""Access to the landed Parquet tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Reading is lazy, so Catalyst prunes columns and pushes filters into
the scan for every plan built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``base_dir``.

    All stored times are UTC instants and every report's dates are UTC
    dates, so the session time zone is pinned to UTC here, before any plan
    that renders or truncates a time is built."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(base_dir, name))
