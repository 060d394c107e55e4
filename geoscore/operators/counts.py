"""Response counting and the cumulative-count changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key of a running response count: the group's position and the response.
COUNT_KEY = ("group_name", "group_city", "group_lat", "group_lon", "response")


def response_counts(rows: DataFrame, key: tuple[str, ...] = COUNT_KEY) -> DataFrame:
    """Rows per key with ``response_count`` = non-null responses (a null response keys a 0)."""
    return rows.groupBy(*key).agg(F.count("response").alias("response_count"))


def latest_counts(changelog: DataFrame, key: tuple[str, ...] = COUNT_KEY) -> DataFrame:
    """Newest cumulative count per key; nulls in the key compare equal.

    The newest row is the one with the greatest ``batch_id``; repeated rows of
    that batch are one, and if rows of the batch still differ the largest
    count wins. A replayed batch therefore changes nothing. Both steps are hash
    aggregates that start map-side, so no row is sorted and a hot key does not
    load one task.
    """
    order = F.coalesce("batch_id", F.lit(-(1 << 63)))
    return (changelog.groupBy(*key, "batch_id").agg(F.max("response_count").alias("response_count"))
            .groupBy(*key).agg(F.max_by("response_count", order).alias("response_count"),
                               F.max("batch_id").alias("batch_id")))
