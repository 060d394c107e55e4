"""Refresh of the business directory from what the saved searches found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.plans import businesses, search
from geoscore.sources.versions import replace_table

VALUES = ("name", "rating", "review_count", "latitude", "longitude", "is_closed")


def refresh(listed: DataFrame, hits: DataFrame) -> DataFrame:
    """The directory ``listed`` brought up to date by one hit per business, with what happened to each row.

    A hit applies to a business that is new or was last updated before the hit was fetched. Values that the hit
    lacks stay; a position changes as a whole. No business is lost, and applying the same hits again changes nothing.
    """
    old = listed.select("business_id", F.struct(*VALUES, "updated_at").alias("old"))
    new = hits.select("business_id", F.struct(*VALUES, "fetched_at").alias("new"))
    applies = F.col("new").isNotNull() & (F.col("old").isNull() | F.coalesce(F.col("old.updated_at") < F.col("new.fetched_at"), F.lit(True)))
    placed = F.col("new.latitude").isNotNull() & F.col("new.longitude").isNotNull()

    def value(name: str) -> Column:
        usable = F.col("applies") & (placed if name in ("latitude", "longitude") else F.col(f"new.{name}").isNotNull())
        return F.when(usable, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}"))

    changed = F.lit(False)
    for name in VALUES:
        changed = changed | ~F.col(name).eqNullSafe(F.col(f"old.{name}"))
    action = (F.when(F.col("old").isNull(), "added").when(~F.col("applies"), "kept").when(changed, "updated").otherwise("confirmed"))
    updated_at = F.when(F.col("applies"), F.col("new.fetched_at")).otherwise(F.col("old.updated_at"))
    return (old.join(new, "business_id", "full").withColumn("applies", applies)
            .select("business_id", "old", "applies", *(value(name).alias(name) for name in VALUES), updated_at.alias("updated_at"))
            .select("business_id", *VALUES, "updated_at", action.alias("action")))


def directory_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every business of the directory or the saved searches, with its newest known values."""
    return refresh(businesses.listings(spark, root), search.latest_hits(spark, root, fields=(*VALUES, "fetched_at")))


def publish_directory(spark: SparkSession, root: str, out: str) -> None:
    """Replace the stored directory by the refreshed one; search calls that do not count go to ``out``_rejects."""
    replace_table(search.search_rejects(spark, root), out + "_rejects")
    replace_table(directory_refresh(spark, root), out)
