"""Large GeoJSON documents are cut into features wherever their blocks end."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from geoscore.plans.areas import load_point_layer
from geoscore.sources.features import read_features

PARTS = ["Feature", '"', "\\", "{", "}", "[", "]", ",", "\n", "é", "漢", " ", "\U0001f600", '"Feature"', " ", "x" * 40]


def made_up_features(draw: random.Random, n: int) -> list[dict]:
    """Properties with every character that means something in JSON, and nested geometries."""
    def text():
        return "".join(draw.choice(PARTS) for _ in range(draw.randrange(12)))

    out = []
    for k in range(n):
        members = [("type", "Feature"), ("properties", {"business_id": f"b{k}", "name": text(), "categories": [text(), "Feature"], text(): [{}]}),
                   ("geometry", None if k % 9 == 0 else {"type": "Point", "coordinates": [k / 7, -k / 3]})]
        draw.shuffle(members)
        out.append(dict(members))
    return out


@pytest.fixture(params=["97b", "1000b", "64m"])
def blocks(spark, request):
    """Blocks of a file that are shorter than a feature, hold a few, or hold all."""
    keys = {"spark.sql.files.maxPartitionBytes": request.param, "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield request.param
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("layout", [{}, {"indent": 1}, {"separators": (",", ":"), "ensure_ascii": False}])
def test_features_keep_content_and_order(spark, scratch, blocks, layout):
    features = made_up_features(random.Random(2), 40)
    path = os.path.join(scratch, "layer.json")
    with open(path, "w") as f:
        json.dump({"crs": {"type": "name", "properties": {"name": "Feature"}}, "bbox": [0, 1], "features": features, "type": "FeatureCollection",
                   "more": {"a": {}}}, f, **layout)
    rows = read_features(spark, path)
    got = {r["feature_index"]: json.loads(r["feature"]) for r in rows.collect()}
    assert got == dict(enumerate(features)) and rows.count() == len(features)
    if blocks == "1000b":
        assert spark.read.option("lineSep", '"Feature"').text(path).select(F.col("_metadata.file_block_start")).distinct().count() > 5


def test_point_layer(spark, scratch):
    features = made_up_features(random.Random(3), 30)
    path = os.path.join(scratch, "layer.json")
    with open(path, "w") as f:
        json.dump({"type": "FeatureCollection", "features": features}, f)
    area = {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, -9], [0, -9]]]}
    areas = spark.createDataFrame([(0, "A", json.dumps(area))], "feature_index long, area_name string, geometry string")
    got = [tuple(r) for r in load_point_layer(spark, path, areas).orderBy("feature_index").collect()]
    want = []
    for k, f in enumerate(features):
        x, y = (f["geometry"] or {"coordinates": (None, None)})["coordinates"]
        p = f["properties"]
        want.append((k, p["business_id"], p["name"], p["categories"], x, y, "A" if x is not None and 0 < x < 2 and -9 < y < 0 else "NA"))
    assert got == want


def test_no_features(spark, scratch):
    path = os.path.join(scratch, "layer.json")
    with open(path, "w") as f:
        f.write('{"type": "FeatureCollection", "features": []}')
    assert read_features(spark, path).count() == 0
