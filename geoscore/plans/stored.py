"""Scoring from stored tables: one run tags everything, all views read it.

A run writes the tagged businesses, RSVP counts and organizations once and
switches readers to all three together. Scores, rankings, coverage and map
layers then come from the stored rows alone, so they agree with each other and
can be rerun at any time without the inputs. Rows that break a table's
declaration are stored apart with their violations and score nowhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geoscore.functions.text import CITY
from geoscore.operators import metrics
from geoscore.operators.conform import BUSINESS_RULES, ORGANIZATION_RULES, RESPONSE_RULES, conform, split_valid
from geoscore.plans import businesses, incubators, rsvp, scorecard
from geoscore.session import shared_dir
from geoscore.sources.versions import read_current, read_tables, replace_table, replace_tables

TABLES = ("businesses", "responses", "organizations")


def store_tagged_tables(spark: SparkSession, root: str, path: str, city: str = CITY) -> None:
    """Tag the three sources and replace the tables of the previous run at ``path``.

    ``city`` follows the street and a comma in every address that is looked up.
    """
    tagged = {"businesses": (businesses.business_collection(spark, root), BUSINESS_RULES),
              "responses": (rsvp.rsvp_area_enrichment(spark, root), RESPONSE_RULES),
              "organizations": (incubators.incubator_collection(spark, root, city), ORGANIZATION_RULES)}
    checked = {name: conform(rows, rules).persist() for name, (rows, rules) in tagged.items()}
    parts = {}
    for name, rows in checked.items():
        parts[name], parts[f"{name}_rejects"] = split_valid(rows)
    replace_tables(spark, parts, path)
    for rows in checked.values():
        rows.unpersist()


def stored_rows(spark: SparkSession, path: str) -> tuple[DataFrame, ...]:
    """The stored businesses, RSVP counts and organizations of the newest run."""
    stored = read_tables(spark, path)
    return tuple(stored[name] for name in TABLES)


def refused_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of one of ``TABLES`` that the newest run refused, with their violations."""
    return read_tables(spark, path)[f"{table}_rejects"]


def stored_scores(spark: SparkSession, path: str) -> DataFrame:
    """The scorecard from the stored rows; repeated rows count each time."""
    b, r, o = stored_rows(spark, path)
    return metrics.score(metrics.merge_metrics(metrics.area_businesses(b), metrics.area_responses(r),
                                               metrics.area_incubators(o)))


def stored_coverage(spark: SparkSession, path: str, areas: DataFrame) -> DataFrame:
    """Which of the stored sources lack data in an area."""
    return scorecard.area_coverage(areas, *stored_rows(spark, path))


def store_scores(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Replace the scorecard at ``out`` by that of the stored tables at ``path``, and read it back.

    The other views take it as their scores: ``scorecard.best_areas``, ``long_format`` and ``map_features``.
    """
    replace_table(stored_scores(spark, path), out)
    return read_current(spark, out)


def scorecard_from_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the tagged tables of one run and score the areas from them."""
    folder = f"{shared_dir(spark)}/geoscore-runs/stored-{uuid.uuid4().hex}"
    store_tagged_tables(spark, root, f"{folder}/tagged")
    return store_scores(spark, f"{folder}/tagged", f"{folder}/scorecard")
