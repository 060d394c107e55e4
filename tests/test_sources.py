"""File sources: the sheet as CSV and the area layer as GeoJSON, read back from files written here."""

from __future__ import annotations

import csv
import json
import os

import pyarrow.parquet as pq

from tables import data_dir
from geoscore.sources.areas import read_feature_collection, read_feature_lines
from geoscore.sources.sheet import read_sheet_csv


def test_sheet_csv_names_and_markers(spark, scratch):
    path = os.path.join(scratch, "sheet.csv")
    # made-up organizations and addresses for the test
    rows = [["Organization", "Street Address", "Postal Code", "City"],
            ["Acme Hub", "1 Main St", "M5V 1A1", "NA"],
            ["N/A", "2, Side Rd", "", "Toronto"],
            ["Quoted \"Lab\"", " ", "-", "null"]]
    with open(path, "w", newline="") as fh:
        csv.writer(fh).writerows(rows)
    df = read_sheet_csv(spark, path, null_columns=("organization", "street_address", "postal_code"))
    assert df.columns == ["organization", "street_address", "postal_code", "city"]
    got = [tuple(r) for r in df.collect()]
    assert got == [("Acme Hub", "1 Main St", "M5V 1A1", "NA"), (None, "2, Side Rd", None, "Toronto"),
                   ('Quoted "Lab"', " ", "-", "null")]


def test_feature_collection_round_trip(spark, scratch):
    table = pq.read_table(os.path.join(data_dir("odd"), "areas.parquet")).to_pylist()
    features = [{"type": "Feature",
                 "properties": {"AREA_NAME": r["area_name"], "LONGITUDE": r["longitude"], "LATITUDE": r["latitude"],
                                "AREA_ID": r["area_id"], "AREA_SHORT_CODE": r["area_short_code"]},
                 "geometry": json.loads(r["geometry"])} for r in sorted(table, key=lambda r: r["feature_index"])]
    doc = os.path.join(scratch, "layer.geojson")
    with open(doc, "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh)
    lines = os.path.join(scratch, "layer.jsonl")
    with open(lines, "w") as fh:
        for i, f in enumerate(features):
            fh.write(json.dumps({"feature_index": i, **f}) + "\n")
    want = {r["feature_index"]: (r["area_name"], r["longitude"], r["latitude"], json.loads(r["geometry"]))
            for r in table}
    for df in (read_feature_collection(spark, doc), read_feature_lines(spark, lines)):
        got = {r["feature_index"]: (r["area_name"], r["longitude"], r["latitude"], json.loads(r["geometry"]))
               for r in df.collect()}
        assert got == want


def test_tables_as_sql_views(spark):
    from geoscore.sources.tables import register_tables
    register_tables(spark, data_dir("odd"), ("areas", "listings"))
    n = spark.sql("SELECT count(*) AS n FROM listings l JOIN areas a ON a.feature_index = 0").first()["n"]
    assert n == len(pq.read_table(os.path.join(data_dir("odd"), "listings.parquet")))


def test_republish_stream_keeps_valid_objects_only(spark, scratch):
    from geoscore.streaming import rsvp_streams as rs
    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    # made-up RSVP lines for the test: two valid objects, one array, one truncated, one empty
    with open(os.path.join(src, "part-0.txt"), "w") as fh:
        fh.write('{"response": "yes", "group": {"group_city": "Toronto"}}\n[1, 2]\n{"response": \n\n'
                 '{"response": "no"}\n')
    lines = spark.readStream.text(src)
    out, rejects = os.path.join(scratch, "out"), os.path.join(scratch, "rejects")
    rs.start_publish(lines, os.path.join(scratch, "ckpt"), out_path=out, rejects_path=rejects,
                     available_now=True).awaitTermination()
    published = [json.loads(r["value"]) for r in spark.read.text(out).collect()]
    assert sorted(p["response"] for p in published) == ["no", "yes"]
    assert sorted(r["reason"] for r in spark.read.parquet(rejects).collect()) == ["empty", "not_json", "not_object"]


def test_command_line_writes_a_job_result(spark, scratch):
    from geoscore.__main__ import main
    out = os.path.join(scratch, "centres")
    main(["plans.areas.area_centres", data_dir("odd"), "--out", out])
    assert spark.read.parquet(out).count() == len(pq.read_table(os.path.join(data_dir("odd"), "areas.parquet")))
