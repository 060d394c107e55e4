"""Benchmark passages in documents, found by latent semantic search.

Benchmark items are cut into passages of ``WINDOW`` words, weighted by TF-IDF
with document frequencies from the whole corpus. A randomised singular value
decomposition turns words into latent vectors: tasks multiply their passages
with the current basis, and the sum is made orthogonal for the next round.
Every text slides a window over its words. Windows whose cosine with an item's
passage reaches ``COSINE`` are candidates. The share of a window's weight that
lies in benchmark words bounds its cosine from above, so most windows need no
vector.

A candidate is confirmed by the longest common subsequence of the item's words
and the text around the window: if it covers ``COPY`` of the item, or ``ANSWER``
of it while the item's last line stands there word for word. So does any run of
``RUN`` words that both have in common, whatever share of a long item it is.

The items are taken in blocks of at most ``RANK`` passages, with one pass over the
corpus each, so a task holds few latent vectors however many items there are. An
item of more passages is a block of its own. There is a latent dimension for
every passage of a block, so that none is lost in the projection. Only letters
and digits count, in lower case. Null and empty texts hold no passages, and
items without words are never found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.llm.common import map_texts, read, texts

WINDOW, STEP = 16, 4
COSINE = 0.6
COPY, ANSWER = 0.75, 0.5
RUN = 24
RANK = 512
SLOTS = 1 << 18
POWER_ROUNDS = 2
_WORD = re.compile(r"[^\W_]+")
_HASH = xxhash.xxh3_64_intdigest


def words(text: str | None) -> np.ndarray:
    """Hashes of the text's words."""
    found = _WORD.findall((text or "").lower())
    return np.fromiter(map(_HASH, found), np.uint64, len(found))


def _slot(code: np.ndarray) -> np.ndarray:
    return (code % np.uint64(SLOTS)).astype(np.int64)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by hash slot, over all documents."""
    def work(piece: pa.RecordBatch) -> dict:
        found = [w for text in piece["text"].to_pylist() for w in set(_WORD.findall((text or "").lower()))]
        seen = np.bincount(_slot(np.fromiter(map(_HASH, found), np.uint64, len(found))), minlength=SLOTS)
        slot = np.flatnonzero(seen)
        return {"slot": slot, "n": seen[slot]}

    schema = pa.schema([("slot", pa.int32()), ("n", pa.int64())])
    counted = map_texts(docs, work, schema).groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(SLOTS)
    n[counted["slot"]] = counted["n"]
    return np.log((n.max(initial=0) + 2) / (n + 1)).astype(np.float32)


def _runs(code: np.ndarray) -> np.ndarray:
    """Hash of the RUN words from each place on."""
    found = np.zeros(max(0, len(code) - RUN + 1), np.uint64)
    for k in range(RUN if len(found) else 0):
        found = found * np.uint64(0x9E3779B97F4A7C15) + code[k:k + len(found)]
    return found


def _passages(code: np.ndarray) -> Iterator[np.ndarray]:
    """Passages that cover an item; the last one ends with it."""
    for start in range(0, max(1, len(code) - WINDOW // 2), WINDOW):
        start = max(0, min(start, len(code) - WINDOW))
        yield np.arange(start, min(len(code), start + WINDOW))


class Index:
    """Latent vectors of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], weight: np.ndarray):
        self.items = [(i, words(t), words((t or "").strip().split("\n")[-1])) for i, t in items]
        self.items = [x for x in self.items if len(x[1])]
        self.runs = [np.unique(_runs(x[1])) for x in self.items]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x[1] for x in self.items)]))
        self.weight = weight
        self.owner = np.array([k for k, x in enumerate(self.items) for _ in _passages(x[1])], np.int64)

    def matrix(self) -> np.ndarray:
        """One row per passage, one column per benchmark word, each row of length 1."""
        rows = np.zeros((len(self.owner), len(self.vocabulary)), np.float32)
        places = ((k, p) for k, x in enumerate(self.items) for p in _passages(x[1]))
        for row, (k, place) in enumerate(places):
            code = self.items[k][1][place]
            np.add.at(rows[row], np.searchsorted(self.vocabulary, code), self.weight[_slot(code)])
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def fit(self, spark: SparkSession) -> None:
        """Randomised SVD; the passages are dealt out and only their summed products come back."""
        rows = self.matrix()
        rank = min(rows.shape)
        basis = np.linalg.qr(np.random.default_rng(7).standard_normal((rows.shape[1], rank)).astype(np.float32))[0]
        parts = [(part.tobytes(),) for part in np.array_split(rows, min(len(rows), 4))]
        dealt = spark.createDataFrame(parts, "rows binary").repartition(len(parts))
        width = rows.shape[1]
        for _ in range(POWER_ROUNDS):
            shared = spark.sparkContext.broadcast(basis)

            def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for raw in batch["rows"].to_pylist():
                        part = np.frombuffer(raw, np.float32).reshape(-1, width)
                        yield pa.RecordBatch.from_pydict({"product": [(part.T @ (part @ shared.value)).tobytes()]})

            made = dealt.mapInArrow(multiply, "product binary").toLocalIterator()
            basis = np.linalg.qr(reduce(np.add, (np.frombuffer(r["product"], np.float32) for r in made))
                                 .reshape(width, rank))[0]
            shared.unpersist()
        self.latent, self.query = basis, rows @ basis

    def search(self, text: str | None) -> list[tuple[int, float, float]]:
        """``(item, cosine, common share)`` of the items that the text holds."""
        code = words(text)
        if not len(code) or not len(self.vocabulary):
            return []
        place = np.minimum(np.searchsorted(self.vocabulary, code), len(self.vocabulary) - 1)
        weight = self.weight[_slot(code)]
        inside = np.where(self.vocabulary[place] == code, weight, np.float32(0))
        length = min(WINDOW, len(code))
        start = np.append(np.arange(0, len(code) - length, STEP), len(code) - length)
        sums = np.zeros((2, len(code) + 1))
        np.cumsum(np.stack((weight, inside)) ** 2, axis=1, dtype=np.float64, out=sums[:, 1:])
        mass, known = sums[:, start + length] - sums[:, start]
        near = known >= COSINE ** 2 * np.maximum(mass, 1e-9)
        if not near.any():
            return []
        start, mass = start[near], mass[near]
        best: dict[int, tuple[float, float]] = {}
        for lo in range(0, len(start), 64):
            at = start[lo:lo + 64, None] + np.arange(length)
            vector = (inside[at][:, None, :] @ self.latent[place[at]])[:, 0]
            cosine = vector @ self.query.T / np.sqrt(mass[lo:lo + 64, None])
            for window, passage in zip(*np.nonzero(cosine >= COSINE)):
                k = int(self.owner[passage])
                item = self.items[k]
                if k in best and best[k][1] >= COPY:
                    continue
                first = start[lo + window]
                around = code[max(0, first - len(item[1])):first + length + len(item[1])]
                common = common_words(item[1], around) / len(item[1])
                if (common >= COPY or (common >= ANSWER and _stands_in(item[2], around))
                        or np.isin(_runs(around), self.runs[k]).any()):
                    best[k] = max(best.get(k, (0.0, 0.0)), (float(min(1, cosine[window, passage])), common), key=lambda x: x[1])
        return [(self.items[k][0], *found) for k, found in sorted(best.items())]


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of the item."""
    at: dict[int, int] = {}
    for k, w in enumerate(item.tolist()):
        at[w] = at.get(w, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for w in text.tolist():
        match = row & at.get(w, 0)
        row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def _stands_in(answer: np.ndarray, text: np.ndarray) -> bool:
    return len(answer) > 0 and answer.tobytes() in text.tobytes()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``[doc_id, item_id, cosine, common]``: one row per document and benchmark item that it holds."""
    spark, source = docs.sparkSession, texts(docs)
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64())])
    found = spark.createDataFrame([], "doc_id long, item_id long, cosine double, common double")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    weight, block, room = None, [], RANK

    def search_block(found: DataFrame) -> DataFrame:
        index = Index(block, weight)
        if not len(index.vocabulary):
            return found
        index.fit(spark)
        shared = spark.sparkContext.broadcast(index)

        def work(piece: pa.RecordBatch) -> dict:
            rows = [(i, *hit) for i, t in zip(piece["doc_id"].to_pylist(), piece["text"].to_pylist())
                    for hit in shared.value.search(t)]
            return dict(zip(schema.names, zip(*rows))) if rows else dict.fromkeys(schema.names, ())

        return found.unionByName(map_texts(source, work, schema))

    for row in items.sort("item_id", "text").toLocalIterator():
        weight = word_weights(source) if weight is None else weight
        size = sum(1 for _ in _passages(words(row["text"])))
        if block and size > room:
            found, block, room = search_block(found), [], RANK
        block.append(tuple(row))
        room -= size
    return search_block(found) if block else found


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All benchmark passages in all documents."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
