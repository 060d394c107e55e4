"""Versioned tables, bucketed upserts and scoring from stored rows."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from geoscore.functions.scoring import METRICS
from geoscore.operators.metrics import area_businesses, area_incubators, area_responses, merge_metrics, score
from geoscore.plans import businesses, incubators, publish, rsvp, scorecard, search, stored
from geoscore.sources import versions
from geoscore.sources.areas import read_areas
from geoscore.streaming.sinks import upsert_batch
from tables import data_dir, rows_of

SCHEMA = "name string, x double, n bigint, note string"


def test_readers_find_the_old_or_the_new_table(spark, scratch):
    path = os.path.join(scratch, "t")
    assert versions.read_current(spark, path) is None
    versions.replace_table(spark.range(3), path)
    before = versions.read_current(spark, path)
    # a run that stops before its last step changes nothing
    versions.write_part(spark.range(9), path)
    assert versions.read_current(spark, path).count() == 3
    versions.replace_table(spark.range(5), path)
    assert (before.count(), versions.read_current(spark, path).count()) == (3, 5)


def test_old_versions_go_but_only_own_ones(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "t")
    versions.replace_table(spark.range(1), path)
    # as if another process had written the first version
    monkeypatch.setattr(versions, "_own_parts", set())
    monkeypatch.setattr(versions, "_written", {})
    for n in range(2, 8):
        versions.replace_table(spark.range(n), path)
    assert versions.read_current(spark, path).count() == 7
    assert len(glob.glob(f"{path}/data/*")) == len(glob.glob(f"{path}/versions/number=*")) == versions.KEPT_VERSIONS + 1


def test_upserts_equal_a_dictionary(spark, scratch):
    draw, path, want = random.Random(5), os.path.join(scratch, "keyed"), {}
    for batch_id in range(8):
        # made-up keys with nulls and both zeros; the first batch has no rows
        rows = [(draw.choice(["a", "b", None]), draw.choice([0.0, -0.0, 1.5, None]), draw.randrange(100), f"b{batch_id}")
                for _ in range(12 if batch_id else 0)]
        assert upsert_batch(spark, spark.createDataFrame(rows, SCHEMA), batch_id, path, ("name", "x"), "n", buckets=4)
        want |= {(r[0], None if r[1] is None else abs(r[1])): r for r in sorted(rows, key=lambda r: r[2])}
        assert not upsert_batch(spark, spark.createDataFrame(rows, SCHEMA), batch_id, path, ("name", "x"), "n")
        got = versions.read_current(spark, path)
        assert rows_of(got) == rows_of(spark.createDataFrame(list(want.values()), SCHEMA))


def test_a_batch_rewrites_only_its_buckets(spark, scratch):
    path = os.path.join(scratch, "keyed")
    upsert_batch(spark, spark.range(500).selectExpr("id", "id AS n"), 0, path, ("id",), "n")
    before = versions.newest_version(spark, path).parts
    upsert_batch(spark, spark.range(1).selectExpr("id", "7L AS n"), 1, path, ("id",), "n")
    after = versions.newest_version(spark, path).parts
    assert len(before) == 17 and sum(before[k] != after[k] for k in before) == 1
    assert versions.read_current(spark, path).agg(F.sum("n"), F.count("n")).first()[:] == (499 * 250 + 7, 500)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("run"))
    stored.store_tagged_tables(spark, data_dir("sf0.01"), path)
    return path


def test_stored_scores_use_accepted_rows_only(spark, run):
    root = data_dir("sf0.01")
    found = businesses.business_collection(spark, root)
    refused = stored.refused_rows(spark, run, "businesses")
    assert refused.count() == found.where("review_count IS NULL").count() > 0
    assert {tuple(r["violations"]) for r in refused.collect()} == {("review_count:null",)}
    want = score(merge_metrics(area_businesses(found.where("review_count IS NOT NULL")),
                               area_responses(rsvp.rsvp_area_enrichment(spark, root)),
                               area_incubators(incubators.incubator_collection(spark, root))))
    assert rows_of(stored.stored_scores(spark, run)) == rows_of(want)
    assert rows_of(stored.scorecard_from_stored_tables(spark, root)) == rows_of(want)


def test_all_views_read_the_stored_run(spark, run, scratch):
    areas = read_areas(spark, data_dir("sf0.01"))
    scores = stored.store_scores(spark, run, os.path.join(scratch, "scores"))
    n = scores.count()
    assert scorecard.long_format(scores).count() == n * len(METRICS)
    best = scorecard.best_areas(scores, 5).collect()
    assert [r["rank"] for r in best] == [1, 2, 3, 4, 5]
    assert best[0]["combined"] == scores.where("neighbourhood <> 'NA'").agg(F.max("combined")).first()[0]
    assert scorecard.map_features(scores, areas, "combined").count() == areas.join(
        scores, areas["area_name"] == scores["neighbourhood"]).count()
    assert rows_of(stored.stored_coverage(spark, run, areas)) == rows_of(scorecard.coverage_gaps(spark, data_dir("sf0.01")))


def test_another_city_is_looked_up(spark, run, scratch):
    stored.store_tagged_tables(spark, data_dir("sf0.01"), scratch, city="Nowhere")
    organizations = stored.stored_rows(spark, scratch)[2]
    assert organizations.count() == stored.stored_rows(spark, run)[2].count()
    assert {r[0] for r in organizations.select("neighbourhood").distinct().collect()} == {"NA"}


def test_writers_keep_every_row(spark, scratch):
    root = data_dir("sf0.001")
    for write, rows in ((publish.publish_live_scorecard, scorecard.area_scorecard_live(spark, root)),
                        (publish.publish_business_hits, search.business_hits_tagged(spark, root))):
        out = os.path.join(scratch, write.__name__)
        for _ in range(2):
            write(spark, root, out)
        written, rejects = (versions.read_current(spark, p) for p in (out, out + "_rejects"))
        assert rows_of(written.unionByName(rejects.drop("violations"))) == rows_of(rows)
