"""Stored tables that switch from one version to the next at once.

A table is a folder. ``data`` holds the rows in parts, each written once and
never changed. Each version has a pointer, one small file that names the parts
it consists of. Writing the pointer is the last step, so readers find either
the old version or the new one, whole, and a run that stops halfway leaves the
old one in place. Unchanged parts are shared by versions.

Parts that no longer belong to any of the newest versions are removed, if this
process wrote them. Those of earlier runs stay: another job may still read them.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# versions whose parts stay, so that a reader has time to finish
KEPT_VERSIONS = 3

# table folder -> its versions written by this process, oldest first
_written: dict[str, list["Version"]] = {}


class Version(NamedTuple):
    number: int
    parts: dict[str, str]


def newest_version(spark: SparkSession, path: str) -> Version | None:
    """The version that readers see now, None before the first."""
    try:
        pointers = (spark.read.option("ignoreMissingFiles", True).schema("parts map<string, string>, number bigint")
                    .parquet(f"{path}/versions"))
        row = pointers.orderBy(F.col("number").desc()).first()
    except AnalysisException:
        return None
    return row and Version(row["number"], dict(row["parts"]))


def new_part(path: str) -> str:
    """A fresh folder for rows of the table at ``path``."""
    return f"{path}/data/{uuid.uuid4().hex}"


def commit(spark: SparkSession, path: str, number: int, parts: dict[str, str]) -> None:
    """Make ``parts`` the table's newest version, then drop what this process wrote and no version needs."""
    pointer = spark.createDataFrame([(parts,)], "parts map<string, string>").coalesce(1)
    pointer.write.mode("overwrite").parquet(f"{path}/versions/number={int(number)}")
    known = _written.setdefault(path, [])
    known.append(Version(int(number), parts))
    while len(known) > KEPT_VERSIONS:
        old = known.pop(0)
        needed = {folder for version in known for folder in version.parts.values()}
        own = {f for f in old.parts.values() if f in _own_parts}
        for folder in [f"{path}/versions/number={old.number}", *(own - needed)]:
            _remove(spark, folder)


# part folders written by this process
_own_parts: set[str] = set()


def _remove(spark: SparkSession, folder: str) -> None:
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    _own_parts.discard(folder)


def write_part(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as one new part and return its folder."""
    folder = new_part(path)
    _own_parts.add(folder)
    rows.write.parquet(folder)
    return folder


def write_buckets(rows: DataFrame, path: str, bucket: str, values: list[str]) -> dict[str, str]:
    """Write one part for each of the ``values`` of column ``bucket``; returns their folders by value."""
    folder = new_part(path)
    parts = {v: f"{folder}/{bucket}={v}" for v in values}
    _own_parts.update(parts.values())
    rows.repartition(bucket).write.partitionBy(bucket).parquet(folder)
    return parts


def replace_table(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the whole table. A rerun never duplicates rows and readers never miss the table."""
    replace_tables(rows.sparkSession, {"rows": rows}, path)


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> None:
    """Replace several tables below ``path`` together: readers see all of one run or all of another."""
    before = newest_version(spark, path)
    parts = {name: write_part(rows, path) for name, rows in tables.items()}
    commit(spark, path, before.number + 1 if before else 0, parts)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version's rows; None before the first version."""
    now = newest_version(spark, path)
    return now and spark.read.parquet(*now.parts.values())


def read_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables that were last replaced together at ``path``, all of the same run."""
    now = newest_version(spark, path)
    if now is None:
        raise FileNotFoundError(f"no stored tables at {path}")
    return {name: spark.read.parquet(folder) for name, folder in now.parts.items()}
