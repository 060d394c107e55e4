"""Trie of the prefixes that rebuilt conversations share.

A rebuilt conversation is the head of a base conversation followed by the rest
of an own one. Its texts are never put together. Each stored conversation gets
one running fingerprint a turn: the turn's hash times a power of its position,
added up modulo a prime. Fingerprints of two parts compose into that of their
sequence, so those of all prefixes follow from the stored ones by arithmetic.

Prefixes of equal depth and fingerprint form a node. They are equal if their
parents are and their last turns hold the same role and text, and both are
checked: the parents by their fingerprints, the turns by comparing the stored
texts that share a hash. Should two differ, all is hashed anew with another salt.

A node belongs to its smallest member, and so do the nodes below it on that
member's path. What a subtree adds up to therefore is a plain sum over the
node's members: each tells whether its own path ends in a leaf of its own, and how
many bytes it shares below with smaller members. No walk over the tree is needed.

Turns stand in order of ``turn`` (null first), then role and text; repeated
rows are turns of their own. A null role or text counts as empty, and turns
without a conversation id are left out. No turns give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.llm.common import read
from geoscore.operators.joins import maybe_broadcast

PRIME = 2 ** 31 - 1
# one base for each of the four parts of a fingerprint
BASES = (48_271, 69_621, 16_807, 39_373)
LANES = range(len(BASES))
MAX_HEAD = 8
# ids of a long list that are hashed in one piece
BLOCK = 1_024
NODE = ["depth", "key1", "key2"]

_RUNNING = ("conv_id long, part int, kind string, pos long, turn_key long, n_bytes long, total long, "
            + ", ".join(f"before{k} long, value{k} long" for k in LANES))


def _turn_hashes(role: Column, text: Column, salt: int) -> tuple[Column, Column]:
    return F.xxhash64(F.lit(salt), role, text), F.xxhash64(text, F.lit(salt), role)


def _stored_turns(conversations: DataFrame, salt: int) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    one, other = _turn_hashes(role, text, salt)
    mask = F.lit(PRIME)
    lanes = [x.bitwiseAND(mask) % PRIME for h in (one, other) for x in (h, F.shiftrightunsigned(h, 31))]
    return (conversations.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                    role.alias("role"), text.alias("text"), one.alias("turn_key"),
                    F.octet_length(text).cast("long").alias("n_bytes"), *[x.alias(f"lane{k}") for k, x in zip(LANES, lanes)]))


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of each base, one row a base."""
    out = np.ones((len(BASES), 1), np.int64)
    while out.shape[1] < n:
        step = np.array([[pow(b, out.shape[1], PRIME)] for b in BASES])
        out = np.concatenate([out, out * step % PRIME], axis=1)
    return out[:, :n]


def _running(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprints and byte totals within each conversation of one sorted partition.

    The first and the last conversation may lie in other partitions too: an ``open`` and a ``close``
    row tell where they stand.
    """
    part, last, done, total, value = TaskContext.get().partitionId(), None, 0, 0, np.zeros(len(BASES), np.int64)

    def mark(kind: str) -> pd.DataFrame:
        row = {"conv_id": last, "part": part, "kind": kind, "pos": done, "turn_key": 0, "n_bytes": 0, "total": total}
        return pd.DataFrame([row | {f"{name}{k}": int(value[k]) for k in LANES for name in ("before", "value")}])

    for rows in batches:
        if rows.empty:
            continue
        conv = rows["conv_id"].to_numpy()
        if last is None:
            last = int(conv[0])
            yield mark("open")
        starts = np.flatnonzero(np.diff(conv, prepend=conv[0] - 1))
        run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(conv)))
        goes_on = (run == 0) & (conv[0] == last)
        pos = np.arange(len(conv)) - starts[run] + goes_on * done

        def added(terms: np.ndarray, so_far: int) -> np.ndarray:
            sums = np.cumsum(terms)
            return sums - (sums - terms)[starts][run] + goes_on * so_far

        powers = _powers(int(pos.max()) + 1)
        terms = [rows[f"lane{k}"].to_numpy() * powers[k][pos] % PRIME for k in LANES]
        values = [added(t, v) % PRIME for t, v in zip(terms, value)]
        totals = added(rows["n_bytes"].to_numpy(), total)
        yield pd.DataFrame({"conv_id": conv, "part": part, "kind": "turn", "pos": pos, "turn_key": rows["turn_key"],
                            "n_bytes": rows["n_bytes"], "total": totals}
                           | {f"before{k}": (values[k] - terms[k]) % PRIME for k in LANES}
                           | {f"value{k}": values[k] for k in LANES})
        last, done, total, value = int(conv[-1]), int(pos[-1]) + 1, int(totals[-1]), np.array([v[-1] for v in values])
    if last is not None:
        yield mark("close")


def _carried(marks: pd.DataFrame) -> pd.DataFrame:
    """What the earlier partitions of a conversation hold, for each partition that goes on with it."""
    n, total, value, rows = 0, 0, [0] * len(BASES), []
    for mark in marks.sort_values(["part", "kind"], ascending=[True, False]).to_dict("records"):
        if mark["kind"] == "open":
            rows.append({"conv_id": mark["conv_id"], "part": mark["part"], "n0": n, "total0": total}
                        | {f"value0{k}": value[k] for k in LANES} | {f"power0{k}": pow(BASES[k], n, PRIME) for k in LANES})
        else:
            value = [(value[k] + pow(BASES[k], n, PRIME) * mark[f"value{k}"]) % PRIME for k in LANES]
            n, total = n + mark["pos"], total + mark["total"]
    return pd.DataFrame(rows, columns=["conv_id", "part", "n0", "total0", *[f"{x}0{k}" for k in LANES for x in ("value", "power")]])


def running_fingerprints(turns: DataFrame) -> DataFrame:
    """Position, fingerprint before and after, and byte total of every stored turn.

    Turns are dealt out by ranges, so that a very long conversation is spread over many tasks.
    """
    ordered = (turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
               .sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn", "role", "text"))
    # stored, since the partitions must not change between the two uses
    found = ordered.mapInPandas(_running, _RUNNING).checkpoint()
    # two rows a partition at most
    carried = (found.where(F.col("kind") != "turn").groupBy("conv_id")
               .applyInPandas(_carried, "conv_id long, part int, n0 long, total0 long, "
                              + ", ".join(f"value0{k} long, power0{k} long" for k in LANES)))
    placed = found.where(F.col("kind") == "turn").join(F.broadcast(carried.where("n0 > 0")), ["conv_id", "part"], "left")

    def moved(name: str, k: int) -> Column:
        first = F.coalesce(F.col(f"value0{k}"), F.lit(0))
        return ((first + F.coalesce(F.col(f"power0{k}"), F.lit(1)) * F.col(f"{name}{k}")) % PRIME).alias(f"{name}{k}")

    return placed.select("conv_id", (F.col("pos") + F.coalesce("n0", F.lit(0))).alias("pos"), "turn_key", "n_bytes",
                         (F.col("total") + F.coalesce("total0", F.lit(0))).alias("total"),
                         *[moved(name, k) for k in LANES for name in ("before", "value")])


def _key(lanes: list[Column], names: tuple[str, str]) -> list[Column]:
    return [F.shiftleft(a, 31).bitwiseOR(b).alias(name) for a, b, name in zip(lanes[::2], lanes[1::2], names)]


def rebuilt_prefixes(stored: DataFrame) -> DataFrame:
    """One row for each prefix of each rebuilt conversation, the empty one included.

    Conversation c starts with the first h stored turns of conversation c - c % 5 and goes on with its own
    turns after its first h, where h is crc32 of c in decimals, modulo 9.
    """
    turn = F.struct("pos", "turn_key", "n_bytes", "total", *[f"{x}{k}" for k in LANES for x in ("before", "value")])
    # eight turns a conversation at most
    heads = (stored.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("pos") < MAX_HEAD, turn))).alias("own"), F.count(F.lit(1)).alias("n_own")))
    base = heads.select(F.col("conv_id").alias("base"), F.col("own").alias("head"), F.col("n_own").alias("n_base"))
    plan = (heads.withColumns({"base": F.col("conv_id") - F.pmod("conv_id", F.lit(5)),
                               "h": (F.crc32(F.col("conv_id").cast("string")) % (MAX_HEAD + 1)).cast("int")})
            .join(base, "base", "left")
            .withColumn("n_head", F.least("h", F.coalesce("n_base", F.lit(0))).cast("int")))

    def at(turns: str, n: str, field: str) -> Column:
        """``field`` after the first ``n`` turns."""
        return F.coalesce(F.get(turns, F.col(n) - 1)[field], F.lit(0))

    back = [F.array(*[F.lit(pow(b, -s, PRIME)) for s in range(MAX_HEAD + 1)]) for b in BASES]
    plan = plan.select(
        "conv_id", "h", "n_head", (F.col("n_head") + F.greatest(F.lit(0), F.col("n_own") - F.col("h"))).alias("length"),
        F.when(F.col("n_head") > 0, F.slice("head", 1, F.col("n_head"))).alias("head"),
        (at("head", "n_head", "total") - at("own", "h", "total")).alias("more_bytes"),
        *[at("head", "n_head", f"value{k}").alias(f"head{k}") for k in LANES],
        *[at("own", "h", f"value{k}").alias(f"skipped{k}") for k in LANES],
        *[F.get(back[k], F.col("h") - F.col("n_head")).alias(f"back{k}") for k in LANES]).checkpoint()

    def prefix(rows: DataFrame, depth: Column, total: Column, before: list[Column], value: list[Column],
               turn_key: Column, n_bytes: Column) -> DataFrame:
        return rows.select("conv_id", depth.cast("long").alias("depth"), *_key(value, ("key1", "key2")),
                           *_key(before, ("parent1", "parent2")), turn_key.alias("turn_key"),
                           (total - n_bytes).alias("bytes_before"), total.alias("bytes_after"), (depth == F.col("length")).alias("ends"))

    zero = F.lit(0).cast("long")
    roots = prefix(plan, F.lit(0), zero, [zero] * 4, [zero] * 4, zero, zero)
    head = plan.select("conv_id", "length", F.inline("head"))
    head = prefix(head, F.col("pos") + 1, F.col("total"), [F.col(f"before{k}") for k in LANES], [F.col(f"value{k}") for k in LANES],
                  F.col("turn_key"), F.col("n_bytes"))
    rest = (stored.join(maybe_broadcast(plan.drop("head"), F.lit(200)), "conv_id").where(F.col("pos") >= F.col("h")))

    def composed(name: str) -> list[Column]:
        return [(F.col(f"head{k}") + (F.col(f"{name}{k}") - F.col(f"skipped{k}") + PRIME) % PRIME * F.col(f"back{k}")) % PRIME
                for k in LANES]

    rest = prefix(rest, F.col("pos") - F.col("h") + F.col("n_head") + 1, F.col("total") + F.col("more_bytes"),
                  composed("before"), composed("value"), F.col("turn_key"), F.col("n_bytes"))
    return roots.unionByName(head).unionByName(rest)


def _all_equal(turns: DataFrame, nodes: DataFrame) -> bool:
    """Whether equal fingerprints stand for equal turns and prefixes."""
    shared = turns.groupBy("turn_key").count().where("count > 1").select("turn_key")
    content = F.struct("role", "text")
    turns = (turns.join(maybe_broadcast(shared, F.lit(16)), "turn_key", "left_semi").groupBy("turn_key")
             .agg(F.min(content).alias("least"), F.max(content).alias("most")))
    return nodes.where(~F.col("alike")).isEmpty() and turns.where(F.col("least") != F.col("most")).isEmpty()


def _list_digests(ends: DataFrame) -> DataFrame:
    """``[*NODE, ends_sha256]`` of the ids that end at a node, in order, joined by commas.

    Ids are joined in blocks; the blocks of a node run through one digest, so a long list is never held whole.
    """
    blocks = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
              .repartition(*NODE).sortWithinPartitions(*NODE, "block"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for rows in batches:
            done = []
            for *now, ids in rows[[*NODE, "ids"]].itertuples(index=False, name=None):
                if now != node:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = now, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=[*NODE, "ends_sha256"])

    return blocks.mapInPandas(digest, "depth long, key1 long, key2 long, ends_sha256 string")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie, named by ``conv_id`` (smallest member) and ``depth``.

    ``n_convs`` counts members, ``n_children`` the next nodes and ``n_leaves`` the childless nodes of the subtree.
    ``saved_tokens`` adds up, over the subtree, the bytes of each node's last text times its members but one.
    ``ends_sha256`` is the digest of the ids of the conversations that end at the node.
    """
    for salt in count():
        turns = _stored_turns(conversations, salt)
        members = rebuilt_prefixes(running_fingerprints(turns)).checkpoint()
        same = [F.min(c) == F.max(c) for c in ("parent1", "parent2", "turn_key")]
        nodes = members.groupBy(*NODE).agg(
            F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"),
            F.min(F.when(F.col("ends"), F.col("conv_id"))).alias("end_conv"), F.first("parent1").alias("parent1"),
            F.first("parent2").alias("parent2"), (same[0] & same[1] & same[2]).alias("alike")).checkpoint()
        if _all_equal(turns, nodes):
            break
    shared = nodes.where("n_convs > 1").select(*NODE, "owner", "n_convs", "n_ends")
    met = members.join(maybe_broadcast(shared, F.lit(64)), NODE)
    foreign = F.col("owner") < F.col("conv_id")
    # each member's path: where it leaves smaller members, whom it leaves, and whether its end is a leaf of its own
    paths = met.groupBy("conv_id").agg(
        F.max(F.when(foreign, F.col("depth"))).alias("left_at"), F.max(F.when(foreign, F.col("owner"))).alias("left_owner"),
        F.max(F.when(foreign, F.col("bytes_after"))).alias("shared_bytes"),
        F.max(F.col("ends") & (foreign | (F.col("n_ends") < F.col("n_convs")))).alias("no_leaf")).checkpoint()
    paths = maybe_broadcast(paths, F.lit(64))
    below = F.greatest(F.lit(0), F.coalesce("shared_bytes", F.lit(0)) - F.col("bytes_before"))
    sums = (met.join(paths, "conv_id").groupBy(*NODE)
            .agg(F.count_if(~F.col("no_leaf")).alias("n_leaves"), F.sum(below).alias("saved_tokens")))
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"),
                                                 F.col("parent2").alias("key2")).agg(F.count(F.lit(1)).alias("n_children")))
    long_lists = _list_digests(met.where(F.col("ends") & (F.col("n_ends") > 1)))
    short_list = F.sha2(F.coalesce(F.col("end_conv").cast("string"), F.lit("")).cast("binary"), 256)
    return (nodes.join(sums, NODE, "left").join(children, NODE, "left").join(long_lists, NODE, "left")
            .withColumnRenamed("owner", "conv_id").join(paths, "conv_id", "left")
            .select("conv_id", "depth",
                    F.when(F.col("depth") - 1 == F.col("left_at"), F.col("left_owner"))
                    .when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"),
                    "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", short_list).alias("ends_sha256")))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all stored conversations."""
    return prefix_nodes(read(spark, root, "conversations"))
