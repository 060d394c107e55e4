"""Address lookup against a gazetteer of candidate positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoscore.functions.text import CITY, full_address, normalize_address


def gazetteer_best(gazetteer: DataFrame) -> DataFrame:
    """One row per normalized address: the best candidate and the candidate count.

    The best candidate has both coordinates, the lowest priority, then the
    smallest latitude and longitude. Its fields are null when no candidate
    of the key has both coordinates. ``min`` of a struct is a map-side
    partial aggregate, so a heavily repeated address costs no single task.
    """
    usable = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                    F.struct("priority", "latitude", "longitude"))
    return (gazetteer.groupBy(normalize_address(F.col("address")).alias("address_key"))
            .agg(F.min(usable).alias("_best"), F.count(F.lit(1)).alias("candidates"))
            .select("address_key", F.col("_best.latitude").alias("latitude"),
                    F.col("_best.longitude").alias("longitude"), F.col("_best.priority").alias("priority"),
                    "candidates"))


def address_key(street: Column, city: str = CITY) -> Column:
    """Join key of a street line: the full city address, normalized."""
    return normalize_address(full_address(street, city))


def geocode(rows: DataFrame, gazetteer: DataFrame, street: str = "street_address", city: str = CITY) -> DataFrame:
    """Add ``latitude`` and ``longitude`` of each row's address; null when unmatched.

    A left join on the normalized address key, so unmatched rows stay
    visible and repeated rows stay repeated.
    """
    best = (gazetteer_best(gazetteer).where(F.col("latitude").isNotNull())
            .select(F.col("address_key").alias("_akey"), "latitude", "longitude"))
    return (rows.withColumn("_akey", address_key(F.col(street), city))
            .join(best, on="_akey", how="left").drop("_akey"))
