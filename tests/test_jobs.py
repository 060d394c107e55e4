"""Jobs checked against plain-Python computations over the same tables, and the publishing steps."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geoscore.sources.versions import read_current
from tables import data_dir, rows_of
from geoscore.operators.conform import CHANGELOG_RULES, conform
from geoscore.plans import areas, businesses, catalog, insights, publish, rsvp, scorecard

FOLDER = "odd"


def _table(name, folder=FOLDER):
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


def _parts(geometry):
    g = json.loads(geometry)
    return g["coordinates"] if g["type"] == "MultiPolygon" else [g["coordinates"]]


@pytest.fixture(scope="module")
def layer():
    """Python copy of the polygon layer: (feature_index, name, parts)."""
    return sorted((r["feature_index"], r["area_name"], _parts(r["geometry"])) for r in _table("areas"))


def _inside_part(rings, x, y):
    # strictly inside the outer ring, which is the first, and strictly outside each hole
    for number, ring in enumerate(rings):
        crossings = 0
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return False
            if (y1 > y) != (y2 > y) and (c > 0) == (y2 > y1):
                crossings += 1
        if crossings % 2 != (number == 0):
            return False
    return True


def area_of(layer, x, y):
    if x is None or y is None:
        return "NA"
    for _, name, parts in sorted(layer, reverse=True):
        if any(_inside_part([[tuple(p[:2]) for p in ring] for ring in part], x, y) for part in parts):
            return name
    return "NA"


def _num(t):
    try:
        v = float(t)
    except (TypeError, ValueError):
        return None
    return v if math.isfinite(v) else None


def _toronto_records():
    out = []
    for r in _table("rsvp_messages"):
        raw = r["value"]
        try:
            msg = json.loads(raw.decode("utf-8", errors="replace")) if raw else None
        except ValueError:
            msg = None
        if not isinstance(msg, dict) or not isinstance(msg.get("group"), dict):
            continue
        g = msg["group"]
        if g.get("group_city") != "Toronto":
            continue
        out.append(msg)
    return out


def test_per_area_rsvp_views(spark, layer):
    recs = _toronto_records()
    reach, guests, venue = defaultdict(set), Counter(), Counter()
    yes_records = Counter()
    for m in recs:
        g = m["group"]
        area = area_of(layer, _num(g.get("group_lon")), _num(g.get("group_lat")))
        resp = m.get("response")
        if resp is not None:
            reach[area]
            if isinstance(m.get("member"), dict) and m["member"].get("member_id") is not None:
                reach[area].add(str(m["member"]["member_id"]))
        if resp == "yes":
            gv = m.get("guests")
            gs = str(gv) if gv is not None else None
            n = int(gs) if gs is not None and gs.strip().lstrip("+-").isdigit() else 0
            guests[area] += 1 + max(n, 0)
            yes_records[area] += 1
        v = m.get("venue") if isinstance(m.get("venue"), dict) else {}
        varea = area_of(layer, _num(v.get("lon")), _num(v.get("lat")))
        venue[varea] += resp is not None
    root = data_dir(FOLDER)
    assert {r["neighbourhood"]: r["members"] for r in rsvp.area_member_reach(spark, root).collect()} == \
        {k: len(v) for k, v in reach.items()}
    assert {r["neighbourhood"]: (r["yes_records"], r["attendees"])
            for r in rsvp.area_guest_weighted(spark, root).collect()} == \
        {k: (yes_records[k], guests[k]) for k in yes_records}
    assert {r["neighbourhood"]: r["responses"] for r in rsvp.area_responses_by_venue(spark, root).collect()} == \
        dict(venue)


def test_topic_counts(spark, layer):
    groups = defaultdict(set)
    names = {}
    for m in _toronto_records():
        g = m["group"]
        if g.get("group_id") is None:
            continue
        area = area_of(layer, _num(g.get("group_lon")), _num(g.get("group_lat")))
        for t in g.get("group_topics") or []:
            if isinstance(t, dict) and t.get("urlkey") is not None:
                groups[(area, t["urlkey"])].add(str(g["group_id"]))
                if t.get("topic_name") is not None:
                    k = (area, t["urlkey"])
                    names[k] = min(names.get(k, t["topic_name"]), t["topic_name"])
    want = sorted(((a, u, names.get((a, u)), len(v)) for (a, u), v in groups.items()), key=repr)
    assert rows_of(rsvp.area_topic_counts(spark, data_dir(FOLDER))) == want


def test_polygon_checks_and_rings(spark):
    want_checks, n_rings = [], 0
    for r in _table("areas"):
        g = json.loads(r["geometry"])
        parts = g["coordinates"] if g["type"] == "MultiPolygon" else [g["coordinates"]]
        rings = [ring for part in parts for ring in part]
        n_rings += len(rings)

        def area2(ring):
            return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1] if ring[0] != ring[-1]
                                                                  else ring[1:]))
        want_checks.append((r["feature_index"], True, g["type"], len(parts), len(rings),
                            sum(len(x) for x in rings), sum(x[0] != x[-1] for x in rings),
                            sum(len(x) < 4 for x in rings), sum(area2(p[0]) < 0 for p in parts if p)))
    assert rows_of(areas.area_polygon_checks(spark, data_dir(FOLDER))) == sorted(want_checks, key=repr)
    assert areas.area_polygons(spark, data_dir(FOLDER)).count() == n_rings


def test_adjacent_groups_match_union_find(spark):
    root = data_dir("sf0.01")
    scored = {r["neighbourhood"] for r in scorecard.area_scorecard(spark, root).collect() if r["combined"] > 0}
    feats = {r["feature_index"]: r["area_name"] for r in _table("areas", "sf0.01")}
    verts = {f for f, n in feats.items() if n in scored}
    parent = {v: v for v in verts}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for r in areas.area_adjacency(spark, root).collect():
        a, b = r["feature_a"], r["feature_b"]
        if a in verts and b in verts:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in verts}
    size = Counter(comp.values())
    want = sorted(((v, feats[v], comp[v], size[comp[v]]) for v in verts), key=repr)
    assert rows_of(scorecard.adjacent_area_groups(spark, root)) == want


def test_quantiles_within_rank_bounds_and_shrinkage(spark):
    root = data_dir("sf0.01")
    rows = businesses.business_collection(spark, root).collect()
    per = defaultdict(list)
    for r in rows:
        if r["review_count"] is not None:
            per[r["neighbourhood"]].append(r["review_count"])
    got = {r["neighbourhood"]: r for r in businesses.approx_review_quantiles(spark, root).collect()}
    assert set(got) == set(per)
    for area, vals in per.items():
        vals.sort()
        n = len(vals)
        assert got[area]["n"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[area][col]]
            assert any(abs(rk - exact_rank) <= tol for rk in ranks)
    city = sum(r["rating"] for r in rows) / len(rows)
    by_area = defaultdict(list)
    for r in rows:
        by_area[r["neighbourhood"]].append(r["rating"])
    for r in businesses.rating_shrinkage(spark, root).collect():
        vals = by_area[r["neighbourhood"]]
        assert math.isclose(r["shrunk_rating"], (sum(vals) + 10 * city) / (len(vals) + 10), rel_tol=1e-9)


def test_publish_replaces_rows_and_keeps_rejects(spark, scratch):
    root = data_dir("sf0.01")
    out = os.path.join(scratch, "scorecard")
    publish.publish_scorecard(spark, root, out)
    publish.publish_scorecard(spark, root, out)
    written = read_current(spark, out)
    assert written.count() == scorecard.area_scorecard(spark, root).count()
    assert read_current(spark, out + "_rejects").count() == 0
    # made-up changelog rows breaking each declared rule
    bad = spark.createDataFrame([("x" * 1001, "c" * 101, "maybe-not-10", None, 1.0, 2 ** 31, -1)],
                                "group_name string, group_city string, response string, group_lat double, "
                                "group_lon double, response_count bigint, batch_id bigint")
    v = conform(bad, CHANGELOG_RULES).first()["violations"]
    assert v == ["group_name:too_long", "group_city:too_long", "response:too_long", "group_lat:null",
                 "response_count:out_of_range"]


def test_feature_lines_round_trip(spark, scratch):
    root = data_dir(FOLDER)
    out = os.path.join(scratch, "features")
    publish.write_feature_lines(areas.area_geojson_features(spark, root), out)
    lines = [json.loads(r["value"]) for r in spark.read.text(out).collect()]
    geoms = {r["area_name"]: json.loads(r["geometry"]) for r in _table("areas")}
    assert len(lines) == len(geoms)
    for f in lines:
        assert f["type"] == "Feature" and set(f) == {"type", "id", "geometry"}
        assert f["geometry"] == geoms[f["id"]]
    layer = scorecard.map_layer_export(spark, data_dir("sf0.01"), "combined").collect()
    scores = {r["neighbourhood"]: r["combined"] for r in scorecard.area_scorecard(spark, data_dir("sf0.01")).collect()}
    assert {r["area_name"]: r["value"] for r in layer} == {k: v for k, v in scores.items()
                                                          if k in {r["area_name"] for r in layer}}
    assert "NA" not in {r["area_name"] for r in layer}


def test_catalog_load_reads_every_page_once(spark):
    root = data_dir(FOLDER)
    loaded = catalog.neighbourhood_catalog_load(spark, root)
    assert loaded.count() == loaded.select("package_id", "record_id").distinct().count()
    chosen = {r["package_id"]: r["resource_id"] for r in catalog.first_active_resource(spark, root).collect()}
    assert {r["package_id"] for r in loaded.collect()} <= set(chosen)
    typed = catalog.catalog_records(spark, root).where(F.col("resource_id").isin(list(chosen.values())))
    assert typed.select("resource_id", "record_id").distinct().count() == loaded.count()


def test_hotspots_and_forecast_cover_their_inputs(spark):
    root = data_dir("sf0.01")
    lst = _table("listings", "sf0.01")
    valid = [r for r in lst if r["longitude"] is not None and r["latitude"] is not None
             and not (r["longitude"] == 0 and r["latitude"] == 0)]
    spots = insights.business_hotspots(spark, root).collect()
    assert len(spots) == 10 and sum(r["businesses"] for r in spots) == len(valid)
    fc = insights.response_forecast(spark, root).collect()
    assert all(0 <= r["peak_hour_of_week"] < 168 and r["expected_next_week"] > 0 for r in fc)
    counted = rsvp.rsvp_city_filter(spark, root).where(F.col("response").isNotNull()).count()
    assert sum(r["history_responses"] for r in fc) <= counted


def test_search_staleness_and_distinct_estimate(spark):
    from geoscore.plans import search
    root = data_dir(FOLDER)
    hits = search.search_response_unnest(spark, root).collect()
    exact = defaultdict(set)
    for h in hits:
        if h["business_id"] is not None:
            exact[h["run_id"]].add(h["business_id"])
    est = {r["run_id"]: r["businesses_estimate"] for r in search.approx_distinct_businesses(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - len(v)) <= 0.02 * len(v) for k, v in exact.items())
    latest = {r["business_id"]: r for r in search.business_hits_tagged(spark, root).collect()}
    listed = {r["business_id"]: r for r in _table("listings")}
    got = {r["business_id"]: (r["rating_diff"], r["reviews_diff"], r["stale"])
           for r in search.search_staleness(spark, root).collect()}
    want = {}
    for b, h in latest.items():
        if b in listed:
            rd = None if h["rating"] is None or listed[b]["rating"] is None else h["rating"] - listed[b]["rating"]
            cd = (None if h["review_count"] is None or listed[b]["review_count"] is None
                  else h["review_count"] - listed[b]["review_count"])
            want[b] = (rd, cd, bool(rd) or bool(cd))
    assert got == want


def test_centre_mismatch_and_listing_quality(spark, layer):
    root = data_dir(FOLDER)
    names = {fi: name for fi, name, _ in layer}
    lst = {r["business_id"]: r for r in _table("listings")}
    per = defaultdict(Counter)
    for h in businesses.nearest_k(spark, root).collect():
        b = lst[h["business_id"]]
        a = area_of(layer, b["longitude"], b["latitude"])
        kind = "inside" if a == names[h["feature_index"]] else "na" if a == "NA" else "elsewhere"
        per[h["feature_index"]][kind] += 1
    got = {r["feature_index"]: (r["hits"], r["hits_inside"], r["hits_elsewhere"], r["hits_na"])
           for r in businesses.centre_area_mismatch(spark, root).collect()}
    assert got == {f: (sum(c.values()), c["inside"], c["elsewhere"], c["na"]) for f, c in per.items()}
    shared = Counter((r["latitude"], r["longitude"]) for r in lst.values()
                     if r["latitude"] is not None and r["longitude"] is not None)
    want = {}
    for b, r in lst.items():
        x, y = r["longitude"], r["latitude"]
        null_xy = x is None or y is None
        zero = not null_xy and x == 0 and y == 0
        reasons = [n for n, ok in (
            ("null_coordinates", null_xy), ("zero_coordinates", zero),
            ("outside_areas", not null_xy and not zero and area_of(layer, x, y) == "NA"),
            ("shared_position", not null_xy and shared[(y, x)] > 1),
            ("null_review_count", r["review_count"] is None),
            ("rating_out_of_range", r["rating"] is None or not 1 <= r["rating"] <= 5 or r["rating"] * 2 % 1 != 0))
            if ok]
        if reasons:
            want[b] = reasons
    got = {r["business_id"]: list(r["reasons"]) for r in businesses.listing_quality(spark, root).collect()}
    assert got == want


def test_catalog_record_maps_keep_text(spark):
    root = data_dir(FOLDER)
    chosen = {r["resource_id"] for r in catalog.first_active_resource(spark, root).collect()}
    pages = {}
    for r in _table("catalog_responses"):
        if r["endpoint"] != "datastore_search" or r["http_status"] != 200 or r["resource_id"] not in chosen:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or body.get("success") is not True:
            continue
        key = (r["resource_id"], r["page_offset"])
        if key not in pages or (r["fetched_at"], r["request_id"]) > pages[key][0]:
            pages[key] = ((r["fetched_at"], r["request_id"]), body)

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return repr(v)
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    want = {}
    for (res, _), (_, body) in pages.items():
        for rec in (body.get("result") or {}).get("records") or []:
            want[(res, rec.get("_id"))] = {k: text(v) for k, v in rec.items()}
    got = {(r["resource_id"], r["record_id"]): dict(r["record"])
           for r in catalog.neighbourhood_catalog_load(spark, root).collect()}
    assert got == want


def test_rejects_are_exactly_the_calls_that_do_not_count(spark):
    from geoscore.plans import search
    root = data_dir(FOLDER)
    codes = {}
    for r in _table("search_responses"):
        try:
            body = json.loads(r["body"])
        except ValueError:
            body = None
        if not isinstance(body, dict):
            codes[r["request_id"]] = "unparseable"
        elif "error" in body:
            err = body["error"]
            codes[r["request_id"]] = (err.get("code") if isinstance(err, dict) and err.get("code") is not None
                                      else "error")
        elif r["http_status"] != 200:
            codes[r["request_id"]] = f"http_{r['http_status']}"
    assert {r["request_id"]: r["code"] for r in search.search_rejects(spark, root).collect()} == codes
    failed = set()
    for r in _table("catalog_responses"):
        try:
            ok = json.loads(r["body"]).get("success") is True
        except (ValueError, AttributeError):
            ok = False
        if r["http_status"] != 200 or not ok:
            failed.add(r["request_id"])
    assert {r["request_id"] for r in catalog.catalog_rejects(spark, root).collect()} == failed


def test_response_profile_adds_up_to_the_forecast(spark):
    root = data_dir("sf0.01")
    profile = insights.area_response_profile(spark, root).collect()
    forecast = {r["neighbourhood"]: r for r in insights.response_forecast(spark, root).collect()}
    sums = defaultdict(float)
    counts = Counter()
    for r in profile:
        assert 0 <= r["hour_of_week"] < 168
        sums[r["neighbourhood"]] += r["expected_responses"]
        counts[r["neighbourhood"]] += r["history_responses"]
    assert set(sums) == set(forecast)
    for area, f in forecast.items():
        assert counts[area] == f["history_responses"]
        assert math.isclose(sums[area], f["expected_next_week"], rel_tol=1e-9)
