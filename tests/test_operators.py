"""Hand-worked cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from geoscore.operators import counts, metrics
from geoscore.operators.geocode import gazetteer_best, geocode
from geoscore.operators.spatial import nearest_k, radius_join, tag_points
from geoscore.sources import rsvp as src

X0, Y0 = -79.625, 43.5


def lon(x):
    return X0 + x / 1024


def lat(y):
    return Y0 + y / 1024


def _ring(points):
    return [[lon(x), lat(y)] for x, y in points]


def _square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def lattice_areas(spark):
    """Five areas on an integer lattice (exact binary coordinates): square, diamond, holed square,
    two-part strips and a late overlapping square."""
    feats = [
        ("SQUARE", {"type": "Polygon", "coordinates": [_ring(_square(0, 0, 100, 100))]}),
        ("DIAMOND", {"type": "Polygon", "coordinates": [_ring([(150, 0), (200, 50), (150, 100), (100, 50),
                                                               (150, 0)])]}),
        ("HOLED", {"type": "Polygon", "coordinates": [_ring(_square(200, 0, 300, 100)),
                                                      _ring(_square(240, 40, 260, 60))]}),
        ("STRIPS", {"type": "MultiPolygon", "coordinates": [[_ring(_square(300, 0, 340, 100))],
                                                            [_ring(_square(360, 0, 400, 100))]]}),
        ("OVERLAP", {"type": "Polygon", "coordinates": [_ring(list(reversed(_square(50, 50, 150, 150))))]}),
    ]
    rows = [(i, f"{name} ({i:03d})", name, 0.0, 0.0, json.dumps(g)) for i, (name, g) in enumerate(feats)]
    return spark.createDataFrame(rows, "feature_index bigint, area_name string, area_short_code string, "
                                       "longitude double, latitude double, geometry string")


CONTAINMENT = [
    (10, 10, "SQUARE"),        # interior
    (0, 10, "NA"),             # on an edge
    (0, 0, "NA"),              # on a vertex
    (75, 75, "OVERLAP"),       # in two features: the later wins
    (50, 75, "SQUARE"),        # on the later feature's edge only
    (125, 25, "NA"),           # on a sloped edge
    (160, 50, "DIAMOND"),      # the ray passes through a vertex
    (250, 50, "NA"),           # in a hole
    (240, 50, "NA"),           # on a hole's edge
    (380, 50, "STRIPS"),       # in the second part
    (350, 50, "NA"),           # between the parts
    (510, 10, "NA"),           # outside everything
    (None, 10, "NA"),          # null coordinate
]


@pytest.mark.parametrize("cell", [None, 0.001, 0.005, 0.05])
def test_containment_cases(spark, cell):
    areas = lattice_areas(spark)
    pts = spark.createDataFrame([(i, None if x is None else lon(x), lat(y)) for i, (x, y, _) in
                                 enumerate(CONTAINMENT)], "id int, lon double, lat double")
    got = {r["id"]: r["neighbourhood"].split(" (")[0]
           for r in tag_points(pts, areas, "lon", "lat", cell_deg=cell).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(CONTAINMENT)}


def test_tagging_keeps_duplicate_rows_and_works_without_broadcast(spark):
    areas = lattice_areas(spark)
    pts = spark.createDataFrame([(lon(10), lat(10))] * 3 + [(lon(250), lat(50))], "lon double, lat double")
    tagged = tag_points(pts, areas, "lon", "lat", broadcast_limit=0)
    assert sorted(r["neighbourhood"] for r in tagged.collect()) == ["NA"] + ["SQUARE (000)"] * 3


def test_tagging_plan_has_no_nested_loop_or_python(spark):
    areas = lattice_areas(spark)
    pts = spark.createDataFrame([(lon(10), lat(10))], "lon double, lat double")
    plan = tag_points(pts, areas, "lon", "lat")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan


SCORE_CASES = [
    # sum_responses, avg_rating, sum_reviews, incubator_count, capped, combined
    (10, 4.0, 0, 2, 10, 80.0),
    (10, 4.0, 1000, 2, 10, 80.0),
    (10, 4.0, 1001, 2, 10, 160.0),
    (49, 4.0, 2000, 1, 49, 392.0),
    (50, 4.0, 3000, 1, 50, 600.0),
    (51, 4.0, 4000, 1, 50, 800.0),
    (80, 3.5, 5000, 2, 50, 1750.0),
    (80, 3.5, 5001, 2, 50, 1750.0),
    (None, 4.0, 500, 2, 0, 0.0),
    (10, 4.0, 500, None, 10, 0.0),
]


def test_score_table(spark):
    rows = [(f"A{i}", c[1], c[2], c[0], c[3]) for i, c in enumerate(SCORE_CASES)]
    merged = spark.createDataFrame(rows, "neighbourhood string, avg_rating double, sum_reviews bigint, "
                                         "sum_responses bigint, incubator_count bigint")
    got = {r["neighbourhood"]: (r["sum_responses"], r["combined"]) for r in metrics.score(merged).collect()}
    assert got == {f"A{i}": (c[4], c[5]) for i, c in enumerate(SCORE_CASES)}
    six = {r["neighbourhood"]: r["combined"] for r in metrics.score(merged, max_bin=6).collect()}
    assert six["A7"] == 2100.0 and six["A6"] == 1750.0


def test_merge_keeps_or_loses_names(spark):
    b = spark.createDataFrame([("A", 4.0, 10), ("B", 3.0, 5)], "neighbourhood string, avg_rating double, "
                                                               "sum_reviews bigint")
    r = spark.createDataFrame([("A", 3), ("C", 4)], "neighbourhood string, sum_responses bigint")
    i = spark.createDataFrame([("A", 1), ("C", 2)], "neighbourhood string, incubator_count bigint")
    merged = sorted(x["neighbourhood"] for x in metrics.merge_metrics(b, r, i).collect())
    assert merged == ["A", "B", "C"]
    written = metrics.merge_metrics_as_written(b, r, i).collect()
    names = sorted((x["neighbourhood"] or "") for x in written)
    assert names == ["", "", "A", "B"]
    lost = [x for x in written if x["neighbourhood"] is None]
    assert sorted(((x["sum_responses"], x["incubator_count"]) for x in lost), key=repr) == [(4, None), (None, 2)]


def test_latest_counts_against_summing(spark):
    key = ("g", "Toronto", 43.7, -79.4)
    rows = [(*key, "yes", 2, 0), (*key, "yes", 3, 1), (*key, "yes", 4, 2), (*key, "yes", 4, 2),
            (None, "Toronto", 43.7, -79.4, None, 0, 1)]
    log = spark.createDataFrame(rows, "group_name string, group_city string, group_lat double, group_lon double, "
                                      "response string, response_count bigint, batch_id bigint")
    latest = {(r["group_name"], r["response"]): (r["response_count"], r["batch_id"])
              for r in counts.latest_counts(log).collect()}
    assert latest == {("g", "yes"): (4, 2), (None, None): (0, 1)}
    assert log.where(F.col("group_name") == "g").where(F.col("batch_id") < 2).agg(F.sum("response_count")) \
        .first()[0] + 4 == 9


def test_counting_and_city_filter(spark):
    # made-up broker payloads for the test
    msgs = [
        {"response": "yes", "group": {"group_city": "Toronto", "group_name": "g", "group_lat": "43.7",
                                      "group_lon": -79.4}},
        {"response": "yes", "group": {"group_city": "Toronto", "group_name": "g", "group_lat": "43.70",
                                      "group_lon": -79.4}},
        {"response": "no", "group": {"group_city": "Toronto", "group_name": "g", "group_lat": 43.7,
                                     "group_lon": -79.4}},
        {"response": None, "group": {"group_city": "Toronto", "group_name": "g", "group_lat": 43.7,
                                     "group_lon": -79.4}},
        {"response": "yes", "group": {"group_city": "toronto", "group_name": "g"}},
        {"response": "yes"},
    ]
    raw = [json.dumps(m).encode() for m in msgs] + [b'{"response": "yes", "group": {', b"", b"[1, 2]",
                                                    b'{"group": {"group_city": "Toronto"}, "x": "\xff"}']
    env = spark.createDataFrame([(bytearray(v), i) for i, v in enumerate(raw)], "value binary, offset bigint") \
        .withColumn("partition", F.lit(0)).withColumn("timestamp", F.current_timestamp())
    flat = src.with_group_position(src.city_rows(src.flatten(env)))
    got = {(r["group_lat"], r["response"]): r["response_count"] for r in counts.response_counts(flat).collect()}
    assert got == {(43.7, "yes"): 2, (43.7, "no"): 1, (43.7, None): 0, (None, None): 0}
    reasons = {r["offset"]: r["reason"] for r in env.select("offset", src.quarantine_reason(F.col("value"))
                                                             .alias("reason")).collect()}
    assert [reasons[i] for i in range(len(raw))] == [None, None, None, None, None, "no_group", "not_json",
                                                     "empty", "not_object", "not_utf8"]


def test_radius_and_ties(spark):
    # made-up centre and business positions for the test
    centre = spark.createDataFrame([(1, -79.4, 43.7)], "feature_index bigint, longitude double, latitude double")
    pts = spark.createDataFrame([("near", -79.4, 43.7 + 0.0179), ("far", -79.4, 43.7 + 0.0180),
                                 ("id7", -79.39, 43.7), ("id3", -79.39, 43.7), ("nul", None, 43.7)],
                                "business_id string, longitude double, latitude double")
    pairs = radius_join(centre, pts, 2000.0)
    got = {r["business_id"]: r["distance_m"] for r in pairs.collect()}
    assert set(got) == {"near", "id7", "id3"}
    assert math.isclose(got["near"], 1990.4, abs_tol=0.1)
    top = nearest_k(pairs.where(F.col("business_id").isin("id7", "id3")), 1).collect()
    assert [r["business_id"] for r in top] == ["id3"]


def test_radius_equals_filtered_pairs(spark):
    centres = spark.createDataFrame([(i, -79.6 + i * 0.013, 43.6 + (i % 5) * 0.011) for i in range(30)],
                                    "feature_index bigint, longitude double, latitude double")
    pts = spark.createDataFrame([(f"b{i}", -79.62 + (i * 37 % 400) * 0.001, 43.58 + (i * 91 % 200) * 0.001)
                                 for i in range(2000)], "business_id string, longitude double, latitude double")
    from geoscore.functions.geometry import haversine_m
    brute = (centres.crossJoin(pts.withColumnRenamed("longitude", "plon").withColumnRenamed("latitude", "plat"))
             .withColumn("d", haversine_m(F.col("longitude"), F.col("latitude"), F.col("plon"), F.col("plat")))
             .where(F.col("d") <= 1500).select("feature_index", "business_id"))
    fast = radius_join(centres, pts, 1500.0).select("feature_index", "business_id")
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, brute.collect()))


def test_geocode_keeps_unmatched_and_repeats(spark):
    # made-up addresses and positions for the test
    gaz = spark.createDataFrame([("1 Main St, Toronto, Canada", 43.7, -79.4, 2),
                                 ("1  MAIN st, toronto, canada ", 43.6, -79.5, 1),
                                 ("1 Main St, Toronto, Canada", None, -79.3, 0),
                                 ("2 Side Rd, Toronto, Canada", None, None, 1)],
                                "address string, latitude double, longitude double, priority int")
    best = {r["address_key"]: (r["latitude"], r["candidates"]) for r in gazetteer_best(gaz).collect()}
    assert best == {"1 main st, toronto, canada": (43.6, 3), "2 side rd, toronto, canada": (None, 1)}
    rows = spark.createDataFrame([("a", "1 Main St"), ("a", "1 Main St"), ("b", "2 Side Rd"), ("c", "9 Nowhere")],
                                 "organization string, street_address string")
    got = sorted((r["organization"], r["latitude"]) for r in geocode(rows, gaz).collect())
    assert got == [("a", 43.6), ("a", 43.6), ("b", None), ("c", None)]


def test_hot_cell_takes_the_shuffle_path_whole(spark):
    areas = lattice_areas(spark)
    # a third of the rows sit on one position; the rest spread over the lattice
    hot = [(i, lon(75), lat(75)) for i in range(1000)]
    spread_rows = [(1000 + i, lon(i * 7 % 410), lat(i * 13 % 160)) for i in range(2000)]
    pts = spark.createDataFrame(hot + spread_rows, "id int, lon double, lat double").repartition(8)
    shuffled = {r["id"]: r["neighbourhood"] for r in tag_points(pts, areas, "lon", "lat", broadcast_limit=0).collect()}
    broadcast = {r["id"]: r["neighbourhood"] for r in tag_points(pts, areas, "lon", "lat").collect()}
    assert len(shuffled) == 3000 and shuffled == broadcast
    assert sum(v == "OVERLAP (004)" for v in shuffled.values()) >= 1000
