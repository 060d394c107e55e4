"""Nodes equal those of conversations that are really rebuilt."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geoscore.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(rows) -> list[tuple]:
    stored = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [t[2:] for t in sorted(turns)] for c, turns in stored.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for c, own in stored.items():
        h = zlib.crc32(str(c).encode()) % 9
        whole = tuple(stored.get(c - c % 5, [])[:h] + own[h:])
        ends[whole].append(c)
        for d in range(len(whole) + 1):
            members[whole[:d]].add(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                    sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(out)


def nodes(df) -> list[tuple]:
    return sorted(map(tuple, prefix_trie.prefix_nodes(df).collect()))


@pytest.fixture(scope="module")
def rows():
    """Made-up turns: common openings, copies, one long conversation, repeated rows and nulls."""
    draw = random.Random(7)
    rows = []
    for conv in range(90):
        kind = draw.randrange(4)
        for turn in range(draw.randrange(1, 13)):
            text = f"turn {turn}é" if turn < 3 * kind else f"turn {turn} variant {draw.randrange(3)}"
            rows.append((conv, turn, ("user", "assistant")[turn % 2], text, "clash"))
    rows += [(203, turn, "user", f"line {turn % 7}", None) for turn in range(300)]
    rows += [(200, 0, None, None, None), (204, None, "user", "first", None), (204, 0, None, "x" * 50_000, None),
             (206, 3, "user", "same", None), (206, 3, "user", "same", None), (207, 3, "user", "b", None), (207, 3, "user", "a", None),
             (None, 1, "user", "nobody's", None), (10 ** 12, 1, "user", "line 0", None)]
    return rows


@pytest.mark.parametrize("partitions", ["1", "9"])
def test_nodes_equal_brute_force(spark, rows, partitions):
    # without coalescing, the long conversation lies in several partitions
    wanted = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        assert nodes(spark.createDataFrame(rows, SCHEMA)) == brute_force(rows)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_no_turns_have_no_nodes(spark):
    assert nodes(spark.createDataFrame([], SCHEMA)) == []


def test_clashing_hashes_are_noticed(spark, rows, monkeypatch):
    # a hash of the text's length alone, until the salt changes
    hashes = prefix_trie._turn_hashes

    def weak(role, text, salt):
        return hashes(role, text, salt) if salt else (F.length(text).cast("long"),) * 2

    monkeypatch.setattr(prefix_trie, "_turn_hashes", weak)
    assert nodes(spark.createDataFrame(rows[:60], SCHEMA)) == brute_force(rows[:60])
