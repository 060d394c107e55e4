"""Near-duplicate documents by an exact Jaccard join of word shingles, with signature trees.

A document's set holds its distinct shingles of five words. Two documents link
if their sets reach a Jaccard similarity of ``LEAST`` percent. Nothing is
estimated: filters only leave out pairs that cannot reach it.

1. Documents with equal sets become one class, for which one of them stands.
2. Similar sets must share one of their first shingles (a fifth of the set and
   one more) in any order common to all. Shingles that repeat across documents
   come last in that order, so passages shared by many rarely bring them together.
3. Each class is compared with one other: the smallest id among all buckets of
   classes that share such a shingle with it. In a group of copies this links
   most, and no pair among them is needed.
4. Classes that are in one bucket but not linked yet go to a signature tree.
   Its nodes hold the OR of their members' token bitmaps and their range of
   sizes. Traversing the tree against itself drops pairs of nodes whose largest
   possible overlap is too small. Larger buckets are split, and the parts are
   traversed pair by pair. Large sets have longer bitmaps, as a bitmap that is
   nearly full tells nothing.
5. Components of the links, spread to all members of a class, are the groups.

Words are lower-cased (A-Z) runs between ASCII white space. A text of fewer than
five words has one shingle, its whole sequence. Null texts and texts without
words have no shingles and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geoscore.llm.common import map_texts, read, texts
from geoscore.operators.graph import connected_components
from geoscore.operators.joins import maybe_broadcast

WORDS = 5
LEAST = 80
REPEATED = 1 << 17
BITS = 2048
MOST_BITS = 1 << 15
LEAF = 8
PART = 1_000
_HASH = xxhash.xxh3_64_intdigest
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """The set of shingle hashes, ascending."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    code = np.fromiter(map(_HASH, found), np.uint64, len(found))
    n = max(1, len(code) - WORDS + 1)
    mixed = np.full(n, min(len(code), WORDS), np.uint64)
    for k in range(min(WORDS, len(code))):
        mixed = (mixed ^ code[k:n + k]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def bitmap(found: np.ndarray) -> np.ndarray:
    """Bits of the hashes, in words of 64: BITS, doubled until there are two a shingle, up to MOST_BITS."""
    width = BITS
    while width < min(2 * len(found), MOST_BITS):
        width *= 2
    bits = np.zeros(width, bool)
    bits[(found % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


def _repeated(docs: DataFrame) -> np.ndarray:
    """Shingles found in most different texts, ascending; at most REPEATED. They steer the order, not the result.

    Each task reports the shingles that it meets in several different texts, and the reports are summed.
    """
    def work(piece: pa.RecordBatch) -> dict:
        sets = {s.tobytes(): s for s in map(shingles, piece["text"].to_pylist())}
        code, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
        return {"shingle": code[n > 2].view(np.int64), "n": n[n > 2]}

    counted = (map_texts(docs, work, pa.schema([("shingle", pa.int64()), ("n", pa.int64())]))
               .groupBy("shingle").agg(F.sum("n").alias("n")).checkpoint())
    room, least = REPEATED, None
    step = F.floor(F.log2("n") * 4)
    for r in counted.groupBy(step.alias("step")).count().sort(F.desc("step")).collect():
        if r["count"] > room:
            break
        room, least = room - r["count"], r["step"]
    if least is None:
        return np.zeros(0, np.uint64)
    return np.sort(counted.where(step >= least).select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _sketches(docs: DataFrame) -> DataFrame:
    """``[doc_id, n, same, bits, first]``: set size, hash of the set, its bitmap and its first shingles."""
    last = docs.sparkSession.sparkContext.broadcast(_repeated(docs))

    def one(found: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray]:
        if len(last.value):
            late = last.value[np.minimum(np.searchsorted(last.value, found), len(last.value) - 1)] == found
            ordered = np.concatenate([found[~late], found[late]])
        else:
            ordered = found
        first = ordered[:len(found) - -(-LEAST * len(found) // 100) + 1] if len(found) else found
        same = xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)
        return len(found), same, bitmap(found).view(np.int64), first.view(np.int64)

    def work(piece: pa.RecordBatch) -> dict:
        made = list(zip(*map(one, map(shingles, piece["text"].to_pylist()))))
        return {"doc_id": piece["doc_id"], **dict(zip(("n", "same", "bits", "first"), made))}

    return map_texts(docs, work, pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("same", pa.int64()),
                                            ("bits", pa.list_(pa.int64())), ("first", pa.list_(pa.int64()))]))


def _possible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``[a, b]`` whose sizes and bitmaps allow the similarity."""
    def end(name: str) -> DataFrame:
        return classes.select(F.col("id").alias(name), F.col("n").alias("n_" + name), F.col("bits").alias("bits_" + name))

    def ones(bits: Column) -> Column:
        return F.aggregate(bits, F.lit(0), lambda total, x: total + F.bit_count(x))

    spare = F.least(*(F.col("n_" + c) - ones(F.col("bits_" + c)) for c in "ab"))
    # null for bitmaps of different lengths; least() then goes by the sizes alone
    common = ones(F.zip_with("bits_a", "bits_b", lambda x, y: x.bitwiseAND(y)))
    return (pairs.join(end("a"), "a").join(end("b"), "b")
            .where((100 + LEAST) * F.least(common + spare, "n_a", "n_b") >= LEAST * (F.col("n_a") + F.col("n_b"))).select("a", "b"))


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``[a, b]`` whose whole sets reach the similarity.

    Texts travel, as they are smaller than their sets. The text of each ``a`` comes first and its partners follow, so
    that a task holds one set at a time. An ``a`` with very many partners has them in several parts.
    """
    pairs = pairs.checkpoint()
    load = pairs.groupBy("a").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")).checkpoint()
    heads = (docs.join(maybe_broadcast(load.withColumnRenamed("a", "doc_id"), F.lit(24)), "doc_id")
             .select(F.col("doc_id").alias("a"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                     F.lit(None).cast("long").alias("b"), "text"))
    placed = (pairs.join(load, "a")
              .select("a", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"), F.col("b").alias("doc_id")).checkpoint())
    partners = docs.join(maybe_broadcast(placed, F.lit(32)), "doc_id").select("a", "part", F.col("doc_id").alias("b"), "text")
    rows = heads.unionByName(partners).repartition("a", "part").sortWithinPartitions("a", "part", F.asc_nulls_first("b"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, b, text in zip(*(batch[name] for name in ("a", "b", "text"))):
                own = shingles(text.as_py())
                if not b.is_valid:
                    head = own
                    continue
                common = len(np.intersect1d(head, own, assume_unique=True))
                if 100 * common >= LEAST * (len(head) + len(own) - common):
                    found.append((a.as_py(), b.as_py()))
            yield pa.RecordBatch.from_pydict({"a": [p[0] for p in found], "b": [p[1] for p in found]}, schema=schema)

    return rows.mapInArrow(run, from_arrow_schema(schema))


def tree_pairs(bits: np.ndarray, size: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of rows of different groups that may be similar, by dual traversal of a signature tree.

    A common shingle sets the same bit in both bitmaps. So the overlap is at most the number of common bits
    and of the shingles that share a bit with others in their own set. The similarity needs an overlap of
    LEAST / (100 + LEAST) of both sizes together.
    """
    order = np.argsort(size, kind="stable")
    bits, size, group = bits[order], size[order], group[order]
    spare = size - np.bitwise_count(bits).sum(axis=1)
    nodes: dict[tuple[int, int], tuple] = {}

    def node(lo: int, hi: int) -> tuple:
        if (lo, hi) not in nodes:
            nodes[lo, hi] = (np.bitwise_or.reduce(bits[lo:hi], axis=0), size[lo], size[hi - 1], spare[lo:hi].max(),
                             group[lo] if (group[lo:hi] == group[lo]).all() else None)
        return nodes[lo, hi]

    found, todo = [], [((0, len(size)), (0, len(size)))]
    while todo:
        a, b = todo.pop()
        (bits_a, low_a, high_a, spare_a, group_a), (bits_b, low_b, high_b, spare_b, group_b) = node(*a), node(*b)
        possible = min(high_a, high_b, int(np.bitwise_count(bits_a & bits_b).sum()) + min(spare_a, spare_b))
        if (100 + LEAST) * possible < LEAST * (low_a + low_b) or (group_a is not None and group_a == group_b):
            continue
        if a[1] - a[0] <= LEAF and b[1] - b[0] <= LEAF:
            x, y = np.arange(*a)[:, None], np.arange(*b)[None, :]
            most = np.minimum(np.bitwise_count(bits[x] & bits[y]).sum(axis=2) + np.minimum(spare[x], spare[y]),
                              np.minimum(size[x], size[y]))
            hit = ((100 + LEAST) * most >= LEAST * (size[x] + size[y])) & (group[x] != group[y]) & (x < y)
            found += [(int(order[i + a[0]]), int(order[j + b[0]])) for i, j in zip(*np.nonzero(hit))]
            continue
        halves = [[(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)] if hi - lo > LEAF else [(lo, hi)] for lo, hi in (a, b)]
        todo += [(p, q) for p in halves[0] for q in halves[1] if p <= q]
    return found


def bucket_pairs(bits: list[np.ndarray], size: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """The pairs of ``tree_pairs`` for bitmaps of several lengths, with one tree for each length.

    Similar sets have bitmaps of one length, or one is twice the other. So the next longer bitmaps join a tree,
    folded to its length, if their sets are small enough.
    """
    words, found = np.array([len(b) for b in bits]), []
    for length in np.unique(words):
        own = words == length
        rows = np.flatnonzero(own | ((words == 2 * length) & (LEAST * size <= 100 * size[own].max())))
        if len(rows) > 1:
            folded = np.stack([np.bitwise_or.reduce(bits[k].reshape(-1, length), axis=0) for k in rows])
            found += [(rows[i], rows[j]) for i, j in tree_pairs(folded, size[rows], group[rows]) if own[rows[i]] or own[rows[j]]]
    return found


def _across(buckets: DataFrame, groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Candidate pairs ``[a, b]`` among the members of a bucket that are in different groups."""
    placed = buckets.join(groups, "id")
    # shingles of one passage often bring the same members together: one bucket stands for them
    mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
                                       F.bit_xor(F.xxhash64("id")).alias("who"), F.sum(F.xxhash64("id", F.lit(1)) % 2 ** 31).alias("sum"))
             .where("low < high").groupBy("members", "who", "sum").agg(F.min("key").alias("key"))
             .select("key", F.ceil(F.col("members") / PART).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    rows = (placed.join(mixed, "key").join(classes.select("id", "n", "bits"), "id")
            .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                    "id", "n", "bits", "component")
            .repartition("key", "one", "two").sortWithinPartitions("key", "one", "two"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def traverse(rows: pa.Table) -> pa.RecordBatch:
            key = np.stack([rows[c].to_numpy() for c in ("key", "one", "two")])
            edge = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0), True])
            ends = np.cumsum(pc.list_value_length(rows["bits"]).to_numpy())
            bits = np.split(pc.list_flatten(rows["bits"]).to_numpy().view(np.uint64), ends[:-1])
            ids, size, group = (rows[c].to_numpy() for c in ("id", "n", "component"))
            pairs = [(ids[lo + i], ids[lo + j]) for lo, hi in zip(edge, edge[1:])
                     for i, j in bucket_pairs(bits[lo:hi], size[lo:hi], group[lo:hi])]
            return pa.RecordBatch.from_pydict({"a": [min(p) for p in pairs], "b": [max(p) for p in pairs]}, schema=schema)

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            if not len(rows):
                continue
            # the last bucket may go on in the next batch; it has at most two parts' rows
            key = np.stack([rows[c].to_numpy() for c in ("key", "one", "two")])
            whole = int(np.argmax((key == key[:, -1:]).all(axis=0)))
            if whole:
                yield traverse(rows.slice(0, whole))
            held = rows.slice(whole)
        if held is not None and len(held):
            yield traverse(held)

    return rows.mapInArrow(run, from_arrow_schema(schema)).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``[doc_id, n_shingles, component_id]``: the smallest id among the documents linked with each one."""
    source = texts(docs)
    sketches = _sketches(source).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    filled = sketches.where("n > 0 and doc_id is not null")
    # one row stands for each set; bitmaps and first shingles stay where they are while copied sets are few
    copied = (filled.groupBy("same", "n").agg(F.min_by("row", "doc_id").alias("chosen"), F.count("*").alias("copies"))
              .where("copies > 1").checkpoint())
    classes = (filled.join(maybe_broadcast(copied, F.lit(32)), ["same", "n"], "left")
               .where("chosen is null or row = chosen").withColumnRenamed("doc_id", "id"))
    postings = classes.select("id", F.explode("first").alias("key"))
    shared = (postings.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("top"))
              .where("pivot < top").drop("top").checkpoint())
    buckets = postings.join(maybe_broadcast(shared, F.lit(32)), "key").checkpoint()
    members = buckets.select("id").distinct().checkpoint()
    # one pair for each class: what the first of its buckets' firsts does not link is left to the tree
    stars = buckets.groupBy(F.col("id").alias("b")).agg(F.min("pivot").alias("a")).where("a < b").select("a", "b")
    links = _similar(_possible(stars, classes), source).checkpoint()
    groups = connected_components(members, links, src="a", dst="b")
    rest = _similar(_across(buckets.select("key", "id"), groups, classes), source).checkpoint()
    if not rest.isEmpty():
        groups = connected_components(members, links.unionByName(rest), src="a", dst="b")
    # only classes with copies or links need a lookup
    known = (classes.select("same", "n", "id", "chosen").join(groups, "id", "left")
             .where("chosen is not null or component < id")
             .select("same", "n", F.coalesce("component", "id").alias("component")))
    return (sketches.select("doc_id", "n", "same").join(maybe_broadcast(known, F.lit(40)), ["same", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(read(spark, root, "documents"))
