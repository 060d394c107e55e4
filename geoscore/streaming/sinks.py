"""Idempotent micro-batch sinks: an append-only changelog and a keyed snapshot table.

Structured Streaming's ``foreachBatch`` is at-least-once: after a failure a
micro-batch may be replayed with the same id. Both sinks make a replay
harmless.

* The changelog stores each micro-batch's changed rows in its own
  ``batch_id=<id>`` partition, written with dynamic partition overwrite, so a
  replay rewrites exactly that partition. Readers take the newest row per key.
* The keyed table holds one row per key, dealt into buckets by a hash of the
  key. A batch rewrites only the buckets of its own keys, and a version pointer
  then switches readers to the new state at once (see ``sources.versions``). A
  batch at or below the newest version is skipped, so a replayed or already
  applied batch changes nothing, and a restart resumes from the newest version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.sources import versions

BATCH_COLUMN = "batch_id"


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows to the changelog partition of ``batch_id``."""
    (batch.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def latest_rows(changelog: DataFrame, key: tuple[str, ...], value_columns: tuple[str, ...]) -> DataFrame:
    """Newest row per key (nulls equal) by ``batch_id``; within a batch the largest values win."""
    newest = F.max(F.struct(BATCH_COLUMN, *value_columns)).alias("_n")
    return (changelog.groupBy(*key).agg(newest)
            .select(*key, *[F.col(f"_n.{c}").alias(c) for c in value_columns]))


# --------------------------------------------------------------------------- keyed table

# A batch with few keys rewrites few buckets; fixed by the table's first batch.
DEFAULT_BUCKETS = 16
_BUCKET = "_bucket"


def _null_safe_on(left: DataFrame, right: DataFrame, key: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def _bucket_of(rows: DataFrame, key: tuple[str, ...], buckets: int) -> Column:
    """Bucket of a key; equal keys share one, 0.0 and -0.0 included."""
    types = dict(rows.dtypes)
    parts = [F.col(k) + F.lit(0.0) if types[k] in ("double", "float") else F.col(k) for k in key]
    return F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, path: str, key: tuple[str, ...],
                 order_column: str, buckets: int = DEFAULT_BUCKETS) -> bool:
    """Apply one batch to the keyed table; returns False when it was already applied.

    Within the batch, the row with the largest ``order_column`` of a key wins.
    """
    now = versions.newest_version(spark, path)
    if now is not None and batch_id <= now.number:
        return False
    cols = batch.columns
    winners = (batch.groupBy(*key).agg(F.max(F.struct(order_column, *[c for c in cols if c not in key
                                                                       and c != order_column])).alias("_w"))
               .select(*key, "_w.*").select(*cols))
    if now is None:
        # a part without rows gives the table its columns, and its name keeps the number of buckets
        parts = {f"of {buckets}": versions.write_part(winners.limit(0), path)}
    else:
        parts = dict(now.parts)
        buckets = next(int(name[3:]) for name in parts if name.startswith("of "))
    winners = winners.withColumn(_BUCKET, _bucket_of(winners, key, buckets)).persist()
    # at most one number for each bucket
    touched = [str(r[0]) for r in winners.select(_BUCKET).distinct().collect()]
    old, rows = [parts[b] for b in touched if b in parts], winners
    if old:
        current = spark.read.parquet(*old)
        kept = current.join(winners, _null_safe_on(current, winners, key), "left_anti")
        rows = winners.unionByName(kept.withColumn(_BUCKET, _bucket_of(kept, key, buckets)))
    versions.commit(spark, path, batch_id, parts | versions.write_buckets(rows, path, _BUCKET, touched))
    winners.unpersist()
    return True
