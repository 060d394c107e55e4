"""Publishing jobs: conform rows to the stored declarations and write tables and map layers.

Snapshot tables are replaced on every run, so a rerun never duplicates rows.
Rows that break a declaration go to a separate reject table with their
violations instead of failing the write or being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.operators.conform import (BUSINESS_RULES, CHANGELOG_RULES, SCORECARD_RULES, conform,
                                        split_valid)
from geoscore.plans import businesses, catalog, incubators, rsvp, scorecard, search
from geoscore.sources.tables import read_table
from geoscore.sources.versions import replace_table


def conform_business_table(spark: SparkSession, root: str) -> DataFrame:
    """Collected businesses checked against the stored business table's declaration."""
    return conform(businesses.business_collection(spark, root), BUSINESS_RULES).select("business_id", "violations")


def conform_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Changelog rows checked against the stored count table's declaration, repeats kept."""
    return conform(read_table(spark, root, "rsvp_changelog"), CHANGELOG_RULES)


def write_checked(rows: DataFrame, rules, path: str) -> None:
    """Write valid rows to ``path`` and rejects to ``path``_rejects, both replaced."""
    checked = conform(rows, rules).persist()
    valid, rejects = split_valid(checked)
    replace_table(valid, path)
    replace_table(rejects, path + "_rejects")
    checked.unpersist()


def scorecard_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the scorecard and of its as-written variant that break the stored table's declaration."""
    cards = {"area_scorecard": scorecard.area_scorecard, "area_scorecard_as_written": scorecard.area_scorecard_as_written}
    one, other = (split_valid(conform(rows(spark, root), SCORECARD_RULES))[1].select(F.lit(name).alias("scorecard"), "*")
                  for name, rows in cards.items())
    return one.unionByName(other)


def publish_scorecard(spark: SparkSession, root: str, out: str) -> None:
    """Score the areas and replace the stored scorecard, rejects kept apart."""
    write_checked(scorecard.area_scorecard(spark, root), SCORECARD_RULES, out)


def publish_search_scorecard(spark: SparkSession, root: str, out: str) -> None:
    """The scorecard from saved search responses; failed calls are kept as rejects."""
    replace_table(search.search_rejects(spark, root), out + "_search_rejects")
    write_checked(scorecard.area_scorecard_from_search(spark, root), SCORECARD_RULES, out)


def publish_live_scorecard(spark: SparkSession, root: str, out: str) -> None:
    """The scorecard with responses counted from the message topic, rejects kept apart."""
    write_checked(scorecard.area_scorecard_live(spark, root), SCORECARD_RULES, out)


def publish_business_hits(spark: SparkSession, root: str, out: str) -> None:
    """The tagged businesses of the saved search responses; rows that break the declaration are kept apart."""
    write_checked(search.business_hits_tagged(spark, root), BUSINESS_RULES, out)


def write_feature_lines(features: DataFrame, path: str, column: str = "feature") -> None:
    """Write GeoJSON features as text, one feature per line, replacing earlier output."""
    features.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def publish_map_layer(spark: SparkSession, root: str, out: str, metric: str = "avg_rating") -> None:
    write_feature_lines(scorecard.map_layer_export(spark, root, metric), out)


def publish_catalog(spark: SparkSession, root: str, out: str) -> None:
    """Replace the loaded neighbourhood records; failed catalog calls go to ``out``_rejects."""
    replace_table(catalog.neighbourhood_catalog_load(spark, root), out)
    replace_table(catalog.catalog_rejects(spark, root), out + "_rejects")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

CONFORM_CHANGELOG_SQL = """
SELECT *, list_filter([
  CASE WHEN length(group_name) > 1000 THEN 'group_name:too_long' END,
  CASE WHEN length(group_city) > 100 THEN 'group_city:too_long' END,
  CASE WHEN length(response) > 10 THEN 'response:too_long' END,
  CASE WHEN group_lat IS NULL THEN 'group_lat:null' END,
  CASE WHEN group_lon IS NULL THEN 'group_lon:null' END,
  CASE WHEN response_count IS NULL THEN 'response_count:null' END,
  CASE WHEN response_count < -2147483648 OR response_count > 2147483647 THEN 'response_count:out_of_range' END,
  CASE WHEN batch_id IS NULL THEN 'batch_id:null' END,
  CASE WHEN batch_id < -2147483648 OR batch_id > 2147483647 THEN 'batch_id:out_of_range' END],
  lambda x: x IS NOT NULL) AS violations
FROM rsvp_changelog
"""
