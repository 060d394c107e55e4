"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe the line (symbols, capitals,
repeated words, word length, ...) and its two neighbours; transition weights
say how often quality changes from one line to the next. Forward-backward
gives each line's probability of being good, and the mean of these, weighted
by line length, is the document's score.

Only documents carry labels, so in training each line takes the label of its
document. The weights are fitted on at most ``SAMPLE`` labelled documents,
picked by a hash of the id; every text is read and scored whole.

Blank lines are skipped. A text without any other line, or null, counts as one
empty line and so gets a score as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.llm.common import map_texts, read, remainder, texts

SAMPLE = 6_000
GOOD = 0.7
STEPS = 150
L2 = 1e-3
_UPPER, _DIGIT, _SYMBOL, _LETTER, _WIDE = range(5)
_KIND = np.zeros((5, 256), np.uint8)
_KIND[_UPPER, 65:91] = 1
_KIND[_DIGIT, 48:58] = 1
_KIND[_SYMBOL, list(b"#$%&*+/<=>@[\\]^_`{|}~!")] = 1
_KIND[_LETTER, 97:123] = _KIND[_LETTER, 65:91] = 1
_KIND[_WIDE, 128:] = 1
N_OWN = 10


def line_features(batch: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of a batch, each line's length, and the lines of each document."""
    lines = [[x for x in (t or "").split("\n") if x.strip()] or [""] for t in batch]
    count = np.array([len(x) for x in lines], np.int64)
    flat = [line for doc in lines for line in doc]
    raw = [line.encode("utf-8", "replace") + b"\n" for line in flat]
    size = np.array([len(x) for x in raw], np.int64)
    data = np.frombuffer(b"".join(raw), np.uint8)
    start = np.cumsum(size) - size
    kinds = np.stack([np.add.reduceat(kind[data], start, dtype=np.int64) for kind in _KIND]) if len(flat) else _KIND[:, :0]
    words = [line.split() for line in flat]
    n = np.maximum(np.array([len(w) for w in words], np.float64), 1)
    distinct = np.array([len(set(w)) for w in words], np.float64)
    own = np.stack([
        np.ones(len(flat)),
        np.minimum(kinds[_SYMBOL] / n, 3),
        kinds[_UPPER] / np.maximum(kinds[_LETTER], 1),
        kinds[_DIGIT] / size,
        np.where(n >= 5, 1 - distinct / n, 0),
        (n >= 5) & (distinct < 0.35 * n),
        np.log1p(n) / 5,
        np.minimum((size - 1 - kinds[_WIDE] / 2) / n, 20) / 10,
        np.array([line.rstrip()[-1:] in {".", "?", "!", ":", '"'} for line in flat]),
        np.r_[False, [a == b for a, b in zip(flat, flat[1:])]] if flat else np.zeros(0),
    ], axis=1).astype(np.float64)
    doc = np.repeat(np.arange(len(batch)), count)
    joined = (doc[1:] == doc[:-1])[:, None]
    near = np.zeros_like(own)
    near[1:] += own[:-1] * joined
    near[:-1] += own[1:] * joined
    return np.hstack([own, near / 2]), size.astype(np.float64), count


def marginals(unary: np.ndarray, change: float, count: np.ndarray) -> np.ndarray:
    """Each line's log-odds weight ``unary`` and the cost of a ``change`` to its probability of being good.

    All chains of the batch advance together, longest first. Messages are
    log-odds: passing one through the transition is a two-state log-sum-exp.
    """
    order = np.argsort(-count, kind="stable")
    start = (np.cumsum(count) - count)[order]
    length = count[order]
    live = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")

    def passed(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds, -change) - np.logaddexp(odds - change, 0)

    forward, backward = np.zeros(len(unary)), np.zeros(len(unary))
    for step in range(1, len(live)):
        at = start[:live[step]] + step
        forward[at] = passed(forward[at - 1] + unary[at - 1])
        back = start[:live[step]] + length[:live[step]] - 1 - step
        backward[back] = passed(backward[back + 1] + unary[back + 1])
    return 1 / (1 + np.exp(-np.clip(unary + forward + backward, -50, 50)))


def fit(batch: list[str], good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and change cost by gradient ascent on the chains' conditional likelihood.

    As all lines of a training chain share a label, the observed number of
    changes is zero; the expected number is taken from neighbouring marginals.
    """
    x, _, count = line_features(batch)
    y = np.repeat(good.astype(np.float64), count)
    # every document weighs the same, however many lines it has
    weight = np.repeat(1 / count, count) / max(1, len(batch))
    inner = np.diff(np.repeat(np.arange(len(batch)), count)) == 0
    w, change = np.zeros(x.shape[1]), 0.5
    mean, square = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    for step in range(1, STEPS + 1):
        p = marginals(x @ w, change, count)
        changes = (p[1:] * (1 - p[:-1]) + p[:-1] * (1 - p[1:]))[inner] @ weight[1:][inner]
        slope = np.r_[x.T @ ((y - p) * weight) - L2 * w, changes - 0.05 * change]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        w, change = w + move[:-1], float(np.clip(change + move[-1], 0, 5))
    return w, change


def score(batch: list[str | None], model: tuple[np.ndarray, float]) -> np.ndarray:
    """Length-weighted mean probability of the lines, per document."""
    x, size, count = line_features(batch)
    p = marginals(x @ model[0], model[1], count)
    start = np.cumsum(count) - count
    return np.add.reduceat(p * size, start) / np.add.reduceat(size, start)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Fit on documents with a ``quality`` label of 0 or 1; one label per document counts."""
    known = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .withColumn("pick", F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))))
    share = min(1.0, sample / max(1, known.count()))
    picked = known.where(F.col("pick") <= int(share * 1_000_003)).drop("pick")
    # at most about ``sample`` rows, so they can go to every task and later come back with their texts
    rows = (texts(docs).join(F.broadcast(picked), "doc_id").select("doc_id", "text", "quality").toPandas()
            .sort_values("doc_id"))
    return fit(rows["text"].tolist(), rows["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``[doc_id, score]`` of every whole text."""
    def work(piece: pa.RecordBatch) -> dict:
        return {"doc_id": piece["doc_id"], "score": score(piece["text"].to_pylist(), model)}

    return map_texts(texts(docs), work, pa.schema([("doc_id", pa.int64()), ("score", pa.float64())]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents; a quarter of the labels is held out of training."""
    docs = read(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = train(docs, read(spark, root, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
