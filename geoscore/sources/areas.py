"""The polygon layer: one row per area feature, in file order.

``feature_index`` is the position of the feature in the layer; where features
overlap, the later one wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.functions.geometry import geometry_parts
from geoscore.sources.features import read_features
from geoscore.sources.tables import read_table


def read_areas(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "areas")


def with_parts(areas: DataFrame) -> DataFrame:
    """Add ``parts`` (array of parts of rings of [lon, lat]) parsed from ``geometry``."""
    return areas.withColumn("parts", geometry_parts(F.col("geometry")))


def area_rings(areas: DataFrame) -> DataFrame:
    """One row per ring: feature, part number, ring number and its positions.

    A Polygon has part 0; ring 0 of a part is its outer ring.
    """
    parts = (with_parts(areas)
             .select("feature_index", "area_name", F.posexplode("parts").alias("part_index", "rings")))
    return (parts
            .select("feature_index", "area_name", "part_index",
                    F.posexplode("rings").alias("ring_index", "coords"))
            .select("feature_index", "area_name", F.col("part_index").cast("int"),
                    F.col("ring_index").cast("int"), "coords"))


def area_centres(areas: DataFrame) -> DataFrame:
    """Each feature's published centre; no centroid is computed."""
    return areas.select("feature_index", "area_name", "longitude", "latitude")


_FEATURE = ("properties struct<AREA_NAME: string, LONGITUDE: double, LATITUDE: double, AREA_ID: bigint, "
            "AREA_SHORT_CODE: string>, geometry string")


def _area_columns(f: DataFrame) -> DataFrame:
    return f.select("feature_index", F.col("properties.AREA_ID").alias("area_id"),
                    F.col("properties.AREA_SHORT_CODE").alias("area_short_code"),
                    F.col("properties.AREA_NAME").alias("area_name"),
                    F.col("properties.LONGITUDE").alias("longitude"),
                    F.col("properties.LATITUDE").alias("latitude"), "geometry")


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """A GeoJSON FeatureCollection file of any size as an area table, in file order.

    Columns match the stored area table; ``geometry`` keeps each feature's
    geometry as JSON text, Polygon or MultiPolygon alike.
    """
    parsed = read_features(spark, path).select("feature_index", F.from_json("feature", _FEATURE).alias("f"))
    return _area_columns(parsed.select("feature_index", "f.*"))


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Features stored one per line with an explicit ``feature_index``."""
    return _area_columns(spark.read.schema(f"feature_index bigint, {_FEATURE}").json(path))
