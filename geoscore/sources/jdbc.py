"""Relational database edges: parallel table reads and appends over JDBC.

Connection settings always come from the caller. A read without bounds is a
single task, so pass a numeric column and its bounds to split the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a whole table; with ``column`` and bounds, in ``partitions`` parallel range scans."""
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows. Not idempotent: prefer snapshot writes or the changelog sink for reruns."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a table's rows, keeping its definition (truncate, then insert)."""
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties or {})
