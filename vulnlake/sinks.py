"""Named snapshot tables.

A snapshot table is an external Parquet table in the session catalog whose
data lives in a version folder. Each write goes to a new folder and then
points the table there, so a write never touches what is being read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def silver_table_name(target_table: str, silver_table: str = "") -> str:
    """Explicit silver name, else ``<target>_silver``; an empty target fails."""
    target = (target_table or "").strip()
    if not target:
        raise ValueError("target_table must not be empty")
    return (silver_table or "").strip() or f"{target}_silver"


def write_snapshot_table(spark: SparkSession, name: str, df: DataFrame, root: str,
                         retired: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` under ``root``.

    A missing table is created. An existing one is pointed to the new version in
    one step, so readers find either version at any time. Only a table whose
    columns change, such as one that holds a retired column (compared
    case-insensitively), is dropped and created again. Returns the table read back."""
    path = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        held = [(f.name, f.dataType) for f in spark.table(name).schema]
        gone = {c.lower() for c in retired} & {c.lower() for c, _ in held}
        if not gone and held == [(f.name, f.dataType) for f in df.schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def write_catalog_tables(spark: SparkSession, bronze: DataFrame, silver: DataFrame, root: str,
                         target_table: str, silver_table: str = "",
                         retired: Iterable[str] = ()) -> DataFrame:
    """Write bronze as ``target_table`` and silver beside it; returns silver read back."""
    silver_name = silver_table_name(target_table, silver_table)
    write_snapshot_table(spark, target_table.strip(), bronze, root, retired)
    return write_snapshot_table(spark, silver_name, silver, root, retired)
