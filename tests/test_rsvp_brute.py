"""RSVP message jobs against a plain-Python brute force over the same records."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tables import data_dir, rows_of
from geoscore.plans import rsvp


def _text(v):
    """A JSON leaf as the all-text schema reads it."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _num(t):
    try:
        x = float(t)
    except (TypeError, ValueError):
        return None
    return x if math.isfinite(x) else None


def _records(folder):
    table = pq.read_table(os.path.join(data_dir(folder), "rsvp_messages.parquet")).to_pylist()
    out = []
    for r in table:
        raw = r["value"]
        try:
            msg = json.loads(raw.decode("utf-8", errors="replace")) if raw else None
        except ValueError:
            msg = None
        if not isinstance(msg, dict):
            msg = {}
        g = msg.get("group") if isinstance(msg.get("group"), dict) else {}
        m = msg.get("member") if isinstance(msg.get("member"), dict) else {}
        out.append({"partition": r["partition"], "offset": r["offset"], "ts": r["timestamp"], "raw": raw,
                    "msg": msg, "city": _text(g.get("group_city")), "name": _text(g.get("group_name")),
                    "lat": _text(g.get("group_lat")), "lon": _text(g.get("group_lon")),
                    "gid": _text(g.get("group_id")), "response": _text(msg.get("response")),
                    "rsvp_id": _text(msg.get("rsvp_id")), "mtime": _text(msg.get("mtime")),
                    "member_id": _text(m.get("member_id"))})
    return out


def _round(v):
    return round(v, 6) if isinstance(v, float) else v


@pytest.fixture(scope="module")
def odd_records():
    return _records("odd")


def test_counts(spark, odd_records):
    want = Counter()
    keys = set()
    for r in odd_records:
        if r["city"] == "Toronto":
            k = (r["name"], "Toronto", _num(r["lat"]), _num(r["lon"]), r["response"])
            keys.add(k)
            want[k] += r["response"] is not None
    expected = sorted((tuple(_round(x) for x in (*k, want[k])) for k in keys), key=repr)
    assert rows_of(rsvp.rsvp_counts(spark, data_dir("odd"))) == expected


def test_quarantine(spark, odd_records):
    want = []
    for r in odd_records:
        raw = r["raw"]
        if not raw:
            reason = "empty"
        else:
            try:
                text = raw.decode("utf-8")
                try:
                    v = json.loads(text)
                    reason = ("not_object" if not isinstance(v, dict)
                              else "no_group" if v.get("group") is None else None)
                except ValueError:
                    reason = "not_json"
            except UnicodeDecodeError:
                reason = "not_utf8"
        if reason:
            want.append((r["partition"], r["offset"], reason))
    assert rows_of(rsvp.rsvp_quarantine(spark, data_dir("odd"))) == sorted(want, key=repr)


def test_duplicates_and_latest_state(spark, odd_records):
    by_version = defaultdict(list)
    by_id = defaultdict(list)
    for r in odd_records:
        if r["rsvp_id"] is not None and r["mtime"] is not None:
            by_version[(r["rsvp_id"], r["mtime"])].append(r["ts"])
        if r["rsvp_id"] is not None:
            by_id[r["rsvp_id"]].append(r)
    dups = sorted(((k[0], k[1], len(v), min(v), max(v)) for k, v in by_version.items() if len(v) > 1), key=repr)
    got = [(a, b, c, d.replace(tzinfo=dt.timezone.utc), e.replace(tzinfo=dt.timezone.utc))
           for a, b, c, d, e in rows_of(rsvp.duplicate_deliveries(spark, data_dir("odd")))]
    assert sorted(got, key=repr) == dups

    def order(r):
        m = _num(r["mtime"])
        return (m is not None, m if m is not None else 0.0, r["ts"], r["partition"], r["offset"])

    want = []
    for rid, rs in by_id.items():
        best = max(rs, key=order)
        want.append((rid, best["response"], best["gid"], len(rs)))
    got = [(r["rsvp_id"], r["response"], r["group_id"], r["versions"])
           for r in rsvp.rsvp_latest_state(spark, data_dir("odd")).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_late_arrivals(spark, odd_records):
    want = []
    for r in odd_records:
        m = _num(r["mtime"])
        if m is None:
            continue
        lag = (r["ts"].timestamp() * 1e6 - m * 1000) / 1e6
        if lag > 3600:
            want.append((r["partition"], r["offset"], r["rsvp_id"], round(lag, 3)))
    got = [(a, b, c, round(d, 3)) for a, b, c, d in rows_of(rsvp.late_arrivals(spark, data_dir("odd")))]
    assert got == sorted(want, key=repr)


def test_group_directory_and_heavy_groups(spark, odd_records):
    groups = defaultdict(list)
    for r in odd_records:
        if r["gid"] is not None:
            groups[r["gid"]].append(r)
    got = {r["group_id"]: (r["n_records"], r["n_members"])
           for r in rsvp.group_directory(spark, data_dir("odd")).collect()}
    assert got == {g: (len(rs), len({r["member_id"] for r in rs if r["member_id"] is not None}))
                   for g, rs in groups.items()}
    total = sum(len(rs) for rs in groups.values())
    heavy = {r["group_id"]: r["share_estimate"] for r in rsvp.heavy_groups_approx(spark, data_dir("odd")).collect()}
    for g, rs in groups.items():
        share = len(rs) / total
        if share >= 0.01:
            assert abs(heavy[g] - share) <= 0.001
        if share < 0.009:
            assert g not in heavy


def test_approximate_members_within_bound(spark):
    exact = {r["neighbourhood"]: r["members"] for r in rsvp.area_member_reach(spark, data_dir("odd")).collect()}
    approx = {r["neighbourhood"]: r["members_estimate"]
              for r in rsvp.approx_members_per_area(spark, data_dir("odd")).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * max(v, 1)


def test_flatten_all_fields(spark, odd_records):
    paths = {"group_name": ("group", "group_name"), "group_country": ("group", "group_country"),
             "group_state": ("group", "group_state"), "group_city": ("group", "group_city"),
             "group_lat": ("group", "group_lat"), "group_lon": ("group", "group_lon"),
             "group_id": ("group", "group_id"), "member_name": ("member", "member_name"),
             "response": ("response",), "guests": ("guests",), "venue_name": ("venue", "venue_name"),
             "lon": ("venue", "lon"), "lat": ("venue", "lat"), "venue_id": ("venue", "venue_id"),
             "visibility": ("visibility",), "member_id": ("member", "member_id"), "photo": ("member", "photo"),
             "event_name": ("event", "event_name"), "event_id": ("event", "event_id"), "time": ("event", "time"),
             "event_url": ("event", "event_url")}

    def get(msg, path):
        v = msg
        for p in path:
            v = v.get(p) if isinstance(v, dict) else None
        return _text(v)

    want = {(r["partition"], r["offset"]): tuple(get(r["msg"], p) for p in paths.values()) for r in odd_records}
    got = {(r["partition"], r["offset"]): tuple(r[c] for c in paths)
           for r in rsvp.rsvp_flatten(spark, data_dir("odd")).collect()}
    assert got == want


def test_publish_keeps_exactly_the_valid_objects(spark, odd_records):
    want = set()
    for r in odd_records:
        try:
            if isinstance(json.loads(r["raw"].decode("utf-8")), dict):
                want.add((r["partition"], r["offset"]))
        except (AttributeError, UnicodeDecodeError, ValueError):
            pass
    got = rsvp.rsvp_publish(spark, data_dir("odd")).collect()
    assert {(r["partition"], r["offset"]) for r in got} == want
    assert all(isinstance(json.loads(r["message"]), dict) for r in got)


def test_counts_from_newest_versions(spark, odd_records):
    by_id = defaultdict(list)
    for r in odd_records:
        if r["rsvp_id"] is not None:
            by_id[r["rsvp_id"]].append(r)

    def order(r):
        m = _num(r["mtime"])
        return (m is not None, m if m is not None else 0.0, r["ts"], r["partition"], r["offset"])
    want, keys = Counter(), set()
    for rs in by_id.values():
        best = max(rs, key=order)
        if best["city"] == "Toronto":
            k = (best["name"], "Toronto", _num(best["lat"]), _num(best["lon"]), best["response"])
            keys.add(k)
            want[k] += best["response"] is not None
    expected = sorted((tuple(_round(x) for x in (*k, want[k])) for k in keys), key=repr)
    assert rows_of(rsvp.rsvp_counts_deduped(spark, data_dir("odd"))) == expected


def test_yes_share_adds_up_per_area(spark):
    root = data_dir("odd")
    counts = rsvp.rsvp_counts(spark, root)
    from geoscore.operators.spatial import tag_points
    from geoscore.sources.areas import read_areas
    tagged = tag_points(counts, read_areas(spark, root), "group_lon", "group_lat").collect()
    yes, no = Counter(), Counter()
    for r in tagged:
        yes[r["neighbourhood"]] += r["response_count"] if r["response"] == "yes" else 0
        no[r["neighbourhood"]] += r["response_count"] if r["response"] == "no" else 0
    got = {r["neighbourhood"]: (r["yes_count"], r["no_count"], r["yes_share"])
           for r in rsvp.area_yes_share(spark, root).collect()}
    assert got == {a: (yes[a], no[a], yes[a] / (yes[a] + no[a]) if yes[a] + no[a] else None)
                   for a in {r["neighbourhood"] for r in tagged}}
