"""Reading the stored input tables.

Each table is one Parquet dataset named after the table below a root folder.
Reads stay lazy so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoscore.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table's Parquet scan.

    Known tables are read with their declared schema; others infer it.
    """
    reader = spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    return reader.parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, names: tuple[str, ...] | None = None) -> list[str]:
    """Register the stored tables as temporary views, for SQL over the same data."""
    registered = []
    for name in names or tuple(TABLE_SCHEMAS):
        read_table(spark, root, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
