"""Cases worked by hand in which a looser rule gives another result. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tables import rows_of
from geoscore.functions.text import is_json_object, is_json_value, to_double
from geoscore.operators import counts
from geoscore.operators.spatial import radius_join, tag_points
from geoscore.plans.areas import feature_json
from geoscore.sources import rsvp as src
from geoscore.streaming import rsvp_streams as rs
from geoscore.streaming import sinks

AREA = "feature_index bigint, area_name string, geometry string"


def _box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def test_each_hole_counts_by_itself(spark):
    rings = [_box(0, 0, 8, 8), _box(1, 1, 4, 4), _box(2, 2, 5, 5), _box(6, 6, 10, 7)]
    areas = spark.createDataFrame([(0, "B", json.dumps({"type": "Polygon", "coordinates": rings}))], AREA)
    cases = {(0.5, 0.5): "B", (1.5, 1.5): "NA", (3.0, 3.0): "NA",  # the last one lies in two holes
             (4.5, 4.5): "NA", (9.0, 6.5): "NA",                   # in the part of a hole beyond the outer ring
             (7.0, 6.5): "NA", (7.0, 5.5): "B"}
    points = spark.createDataFrame(list(cases), "x double, y double")
    got = {(r["x"], r["y"]): r["neighbourhood"] for r in tag_points(points, areas, "x", "y").collect()}
    assert got == cases


def test_a_replaced_layer_is_used_at_once(spark, scratch):
    path = os.path.join(scratch, "areas")
    point = spark.createDataFrame([(0.5, 0.5)], "x double, y double")
    for name in ("OLD", "NEW"):
        spark.createDataFrame([(0, name, json.dumps({"type": "Polygon", "coordinates": [_box(0, 0, 1, 1)]}))],
                              AREA).write.mode("overwrite").parquet(path)
        assert tag_points(point, spark.read.parquet(path), "x", "y").first()["neighbourhood"] == name


def test_radius_reaches_across_longitude_180(spark):
    centres = spark.createDataFrame([(1, 179.999, 10.0), (2, -179.999, 10.0), (3, 0.0, 90.0)],
                                    "feature_index int, longitude double, latitude double")
    points = spark.createDataFrame([("east", -179.999, 10.0), ("west", 179.999, 10.0), ("pole", 120.0, 89.999)],
                                   "business_id string, longitude double, latitude double")
    found = radius_join(centres, points, radius_m=500.0).select("feature_index", "business_id")
    assert rows_of(found) == [(1, "east"), (1, "west"), (2, "east"), (2, "west"), (3, "pole")]


JSON_TEXTS = {
    '{"a": 1}': (True, True), ' {} \n': (True, True), '{"a": 1, "a": 2}': (True, True), "[1]": (False, True),
    "3": (False, True), '{"a": 1} xx': (False, False), '{"a": 1}{"b": 2}': (False, False),
    '{"a": 1},{"b": 2}': (False, False), '{"a": 1}] xx': (False, False), "{'a': 1}": (False, False),
    '{"a": ': (False, False), "[1] xx": (False, False), "": (False, False), None: (False, False),
}


def test_json_holds_one_value_and_nothing_else(spark):
    df = spark.createDataFrame([(t,) for t in JSON_TEXTS], "t string")
    assert {r[0]: (r[1], r[2]) for r in df.select("t", is_json_object(F.col("t")), is_json_value(F.col("t"))).collect()} == JSON_TEXTS


def test_counting_quarantine_and_publishing_agree(spark):
    group = '{"response": "yes", "group": {"group_name": "g"}'
    payloads = [group + "}", group + "} xx", group + ', "x": 1, "x": 2}', group.replace('"', "'") + "}", group]
    df = spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate(payloads)], "i int, value binary")
    got = df.select("i", src.parse_message(F.col("value"))["response"], src.publishable(F.col("value")),
                    src.quarantine_reason(F.col("value")))
    bad = (None, False, "not_json")
    assert [tuple(r)[1:] for r in got.sort("i").collect()] == [("yes", True, None), bad, ("yes", True, None), bad, bad]


def test_messages_are_single_whole_objects(spark):
    # made-up payloads that break or imitate the list in which they are parsed
    whole = '{"response": "yes", "venue": 5}'
    payloads = {whole: "yes", f" {whole}\n": "yes", f"{whole},{whole}": None, f"{whole}]": None, f"{whole}] xx": None, f"{whole}}}": None,
                f"{whole},": None, f'{whole},{{"_end":"here"}}]': None, f'{whole},{{"_end":"here"}}': None, f"[{whole}]": None, "3": None,
                '"yes"': None, "null": None, "": None, " ": None, '{"response": "yes"': None, '{"response": "no", "response": "yes"}': "yes",
                "{'response': 'yes'}": None, '{"response": yes}': None}
    df = spark.createDataFrame([(p, bytearray(p.encode())) for p in payloads], "p string, value binary")
    assert {r[0]: r[1] for r in df.select("p", src.parse_message(F.col("value"))["response"]).collect()} == payloads


def test_numbers_carry_no_type_suffix(spark):
    texts = {"43.65": 43.65, " -79 ": -79.0, "1e3": 1000.0, ".5": 0.5, "43.65d": None, "1f": None, "NaN": None,
             "Infinity": None, "1e999": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", to_double(F.col("t"))).collect()} == texts


def test_a_feature_takes_one_line(spark):
    made = spark.range(1).select(feature_json(F.lit("A"), F.lit('{"type":\n"Point",\r\n"coordinates":[1,2]}'))).first()[0]
    assert "\n" not in made and "\r" not in made and json.loads(made)["geometry"]["coordinates"] == [1, 2]


def test_features_carry_any_name(spark):
    names = ["a\u2028b", "\u0085", "{}", '"}', "\\", "", None, "x\ny"]
    made = spark.createDataFrame([(n,) for n in names], "n string").select("n", feature_json(F.col("n"), F.lit("{}"))).collect()
    assert [json.loads(r[1]) for r in made] == [{"type": "Feature", "id": r["n"], "geometry": {}} for r in made]


def test_newest_counts_are_hash_aggregated(spark, capsys):
    rows = [("g", "c", 1.0, 2.0, "yes", 3, 1), ("g", "c", 1.0, 2.0, "yes", 9, 2), ("g", "c", 1.0, 2.0, "yes", 8, 2),
            (None, "c", None, 2.0, "no", 5, 7), (None, "c", None, 2.0, "no", 4, None)]
    log = spark.createDataFrame(rows, "group_name string, group_city string, group_lat double, group_lon double, "
                                      "response string, response_count bigint, batch_id bigint")
    latest = counts.latest_counts(log)
    assert rows_of(latest.select("response", "response_count", "batch_id")) == [("no", 5, 7), ("yes", 9, 2)]
    capsys.readouterr()
    latest.explain()
    assert "SortAggregate" not in capsys.readouterr().out


@pytest.mark.parametrize("together", [True, False])
def test_stream_counts_the_earliest_copy(spark, scratch, together):
    def record(offset, minute, response):
        value = json.dumps({"rsvp_id": "1", "mtime": "5", "response": response,
                            "group": {"group_name": "g", "group_city": "Toronto", "group_lat": "1", "group_lon": "2"}})
        return (None, bytearray(value.encode()), "t", 0, offset, dt.datetime(2024, 1, 1, 0, minute), 0)

    # the copy sent first is stored, and arrives, last
    late, early = record(1, 9, "no"), record(2, 1, "yes")
    topic = os.path.join(scratch, "topic")
    for batch in ([[late, early]] if together else [[late], [early]]):
        spark.createDataFrame(batch, src.ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        rs.start_changelog(rs.earliest_records(rs.topic_stream(spark, topic)), f"{scratch}/log", f"{scratch}/ckpt",
                           available_now=True).awaitTermination()
    assert rows_of(rs.deduped_counts(sinks.read_changelog(spark, f"{scratch}/log"))) == [("g", "Toronto", 1.0, 2.0, "yes", 1)]
