"""Language-model scores from a hashed maximum-entropy model with word classes.

The probability of a token is that of its class, given the words before it,
times that of the token within its class. Frequent words are classes of their
own; all others share classes by their last letters. The class is predicted by a
softmax over hashed features: the word before, the two words before together,
the second and third word before alone (skips), and the ending before. Within a
class, a token has its smoothed relative frequency.

Counts and softmax weights come from all training texts. In each round, every
task improves the current weights on its share of about ``TASK_TOKENS`` tokens,
and each row's mean change over the tasks that met it is added for the next
round. The table of weights has a row or more for each token that training texts
repeat, as a context met once tells nothing about other texts. So it grows with
the corpus, up to ``MOST_FEATURES`` rows: 32 MB for each task and for the driver.
Beyond that contexts share rows by their hash, and none is left out.

The most frequent ``HEAD`` tokens' counts go to every task; all other tokens of
a text are looked up by a join. Tokens are lower-cased (A-Z) words between ASCII
white space, then one end of text. Null texts count as empty: only the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.llm.common import _pieces, map_texts, read, remainder, texts

HEAD = 1 << 17
ROUNDS, TASK_TOKENS = 3, 1 << 22
SINGLES, ENDINGS = 15, 16
CLASSES = SINGLES + ENDINGS + 1
LEAST_FEATURES, MOST_FEATURES, CHUNK = 1 << 14, 1 << 18, 1 << 12
BATCH, PLACE, FEW = 2_048, 16, 16
TINY = np.finfo(np.float32).tiny
ROW = np.dtype((np.void, 4 * CLASSES))
STRIDE = 1 << 12
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)])
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LETTERS = np.array([xxhash.xxh3_64_intdigest(bytes([c])) for c in _LOWER], np.uint64)
_BASE = 0xD1342543DE82EF95
_END = np.uint64(xxhash.xxh3_64_intdigest(b""))
_END_CLASS = ENDINGS
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63],
                np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first powers of ``base``, from 0 on and ``n`` or more, modulo 2^64."""
    def some(first: int, count: int) -> np.ndarray:
        return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count - 1, first % 2 ** 64, np.uint64)])

    return (some(pow(base, STRIDE, 2 ** 64), n // STRIDE + 1)[:, None] * some(base, STRIDE)).ravel()


def tokens(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by an end, their ending classes, and the tokens of each text.

    A word's hash is a polynomial of its letters' codes. All of them come from one running sum over the texts.
    """
    found = pc.fill_null(batch, "").cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    raw = np.frombuffer(b"\n" + b"\n".join(found) + b"\n", np.uint8)
    edge = np.flatnonzero(np.diff(_SPACE[raw]))
    start, last = edge[::2] + 1, edge[1::2]
    total = _LETTERS[raw]
    total *= _powers(_BASE, len(raw))[:len(raw)]
    np.cumsum(total, out=total)
    hashes = (total[last] - total[start - 1]) * _powers(pow(_BASE, -1, 2 ** 64), len(raw))[start]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX[0]
    one, two, three = (np.where(last - k >= start, _LOWER[raw[last - k]], 0) for k in range(3))
    endings = (one * 31 + two * 7 % 256 + three) % 61 % ENDINGS
    # the line break after each text
    close = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    before = np.searchsorted(start, close)
    count = np.diff(before, prepend=0) + 1
    code, ending = np.full(count.sum(), _END), np.full(count.sum(), _END_CLASS)
    at = np.arange(len(start)) + np.repeat(np.arange(len(found)), count - 1)
    code[at], ending[at] = hashes, endings
    return code, ending, count


def _features(code: np.ndarray, ending: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
    """Rows, in a table of ``size``, of every token's five context features; texts start without a context."""
    shift = np.uint64(65 - size.bit_length())
    place = np.arange(len(code)) - np.repeat(np.cumsum(count) - count, count)
    one, two, three = (np.where(place >= k, np.roll(code, k), np.uint64(0)) for k in (1, 2, 3))
    before = np.where(place >= 1, np.roll(ending, 1), CLASSES).astype(np.uint64)
    parts = (one, one + two * _MIX[1], two, three, before)
    return np.stack([((p + np.uint64(k + 1)) * _MIX[k] >> shift).view(np.int64) for k, p in enumerate(parts)])


def _classes(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each class's likelihood, in proportion, and the sum of these."""
    odds = weights.take(rows[0], axis=0)
    for own in rows[1:]:
        odds += weights.take(own, axis=0)
    # only large exponents need a common factor taken out
    if max(odds.max(), -odds.min()) > 60:
        odds -= np.ascontiguousarray(odds.T).max(axis=0)[:, None]
    np.exp(odds, out=odds)
    return odds, np.einsum("ij->i", odds)


def _class_of(code: np.ndarray, ending: np.ndarray, singles: np.ndarray) -> np.ndarray:
    """``singles`` are the ascending hashes of the words with a class of their own."""
    if not len(singles):
        return ending
    at = np.minimum(np.searchsorted(singles, code), len(singles) - 1)
    return np.where(singles[at] == code, ENDINGS + 1 + at, ending)


def improve(weights: np.ndarray, past: np.ndarray, batch: pa.Array, singles: np.ndarray) -> None:
    """One pass of gradient steps, scaled by each row's past gradients; changes both arrays."""
    code, ending, count = tokens(batch)
    rows, target = _features(code, ending, count, len(weights)), _class_of(code, ending, singles)
    for lo in range(0, len(code), BATCH):
        own, want = rows[:, lo:lo + BATCH], target[lo:lo + BATCH]
        # rows of the table with their places in the batch, sorted as one number
        at = np.sort((own.ravel() << PLACE) + np.arange(own.size))
        place = at & ((1 << PLACE) - 1)
        at >>= PLACE
        new = np.r_[True, at[1:] != at[:-1]]
        first = np.flatnonzero(new)
        size, token = np.diff(first, append=len(at)), place % len(want)
        # rows met most often come first
        order = np.argsort(own.size - size.astype(np.uint16), kind="stable")
        nth, rank = np.empty(own.size, np.int64), np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        nth[place] = np.repeat(rank, size)
        # each row is read once and written once
        at = at[first[order]]
        met = weights.take(at, axis=0)
        slope, total = _classes(met, nth.reshape(own.shape))
        slope /= total[:, None]
        slope[np.arange(len(want)), want] -= 1
        often = size > FEW
        change = slope.take(token[first[order]], axis=0)
        if often.any():
            change[rank[often]] = np.add.reduceat(slope.take(token[np.repeat(often, size)], axis=0), np.cumsum(size[often]) - size[often], axis=0)
        # most rows are met a few times only; sums over short stretches are slow
        tops, first, size = np.count_nonzero(often), first[order], size[order]
        for k in range(1, FEW):
            again = np.count_nonzero(size > k)
            change[tops:again] += slope.take(token[first[tops:again] + k], axis=0)
        seen = past[at] + np.einsum("ij,ij->i", change, change) / CLASSES
        past[at] = seen
        change *= (0.1 / np.sqrt(seen))[:, None]
        met -= change
        # whole rows are copied, not numbers
        weights.view(ROW)[at] = met.view(ROW)


def _mean_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean change of each row over the tasks that changed it, by chunk of the table."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for chunk, rows, scale, change in zip(*(batch[name].to_pylist() for name in ("chunk", "rows", "scale", "change"))):
            total, n = sums.setdefault(chunk, (np.zeros((CHUNK, CLASSES), np.float32), np.zeros((CHUNK, 1), np.float32)))
            at = np.frombuffer(rows, np.int16)
            total[at] += np.frombuffer(change, np.int8).reshape(-1, CLASSES) * np.frombuffer(scale, np.float32)[:, None]
            n[at] += 1
    for chunk, (total, n) in sums.items():
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "change": [(total / np.maximum(n, 1)).tobytes()]})


def train_classes(training: DataFrame, singles: np.ndarray, n_tokens: int, repeated: int) -> np.ndarray:
    """Class weights: rounds of parallel passes over all training texts, averaged."""
    weights = np.zeros((min(MOST_FEATURES, max(LEAST_FEATURES, 1 << repeated.bit_length())), CLASSES), np.float32)
    # a task's changes are as large as the table, so tasks follow the text and not its partitions
    dealt = training.coalesce(math.ceil((n_tokens + 1) / TASK_TOKENS))
    for _ in range(ROUNDS):
        start = training.sparkSession.sparkContext.broadcast(weights.astype(np.float16))

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, past = start.value.astype(np.float32), np.full(len(start.value), 1e-3, np.float32)
            for batch in batches:
                for piece in _pieces(batch, "text"):
                    improve(own, past, piece["text"], singles)
            for lo in range(0, len(own), CHUNK):
                at = np.flatnonzero(past[lo:lo + CHUNK] > np.float32(1e-3))
                if len(at):
                    change = own[lo + at] - start.value[lo + at]
                    # a byte for each weight: the tables of all tasks are most of what is shuffled
                    scale = np.maximum(np.abs(change).max(axis=1), np.float32(1e-9)) / 127
                    yield pa.RecordBatch.from_pydict({
                        "chunk": pa.array([lo // CHUNK], pa.int32()), "rows": [at.astype(np.int16).tobytes()],
                        "scale": [scale.tobytes()], "change": [np.rint(change / scale[:, None]).astype(np.int8).tobytes()]})

        made = (dealt.mapInArrow(run, "chunk int, rows binary, scale binary, change binary").repartition("chunk")
                .mapInArrow(_mean_changes, "chunk int, change binary"))
        weights = weights.copy()
        for r in made.toLocalIterator():
            weights[r["chunk"] * CHUNK:(r["chunk"] + 1) * CHUNK] += np.frombuffer(r["change"], np.float32).reshape(-1, CLASSES)
        start.destroy()
    return weights


def count_tokens(training: DataFrame) -> DataFrame:
    """``[token, ending, n]`` over all training texts."""
    def work(piece: pa.RecordBatch) -> dict:
        code, ending, _ = tokens(piece["text"])
        met = pa.table({"token": code.view(np.int64), "ending": ending}).group_by(["token", "ending"], use_threads=False)
        met = met.aggregate([([], "count_all")])
        return {"token": met["token"].to_numpy(), "ending": met["ending"].to_numpy(), "n": met["count_all"].to_numpy()}

    schema = pa.schema([("token", pa.int64()), ("ending", pa.int32()), ("n", pa.int64())])
    return map_texts(training, work, schema).groupBy("token", "ending").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, ascending, and counts of at most HEAD tokens: all those above one count."""
    step = F.floor(F.log2("n") * 8)
    room, least = HEAD, None
    for r in counts.groupBy(step.alias("step")).count().sort(F.desc("step")).collect():
        if r["count"] > room:
            break
        room, least = room - r["count"], r["step"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    head = counts.where(step >= least).select("token", "n").toPandas()
    token, n = head["token"].to_numpy(np.int64).view(np.uint64), head["n"].to_numpy(np.int64)
    order = np.argsort(token)
    return token[order], n[order]


def score_texts(docs: DataFrame, in_training: Column) -> DataFrame:
    """``[doc_id, n_tokens, n_known, train_tokens, base_score, score]`` of every text; scores are log10.

    ``base_score`` is that of single-token frequencies, smoothed by one.
    """
    source = texts(docs)
    training = source.where(in_training)
    counts = count_tokens(training).checkpoint()
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v"),
                                             F.count_if(F.col("n") > 1).alias("repeated")).collect()
    total, distinct = sum(r["n"] for r in by_ending), sum(r["v"] for r in by_ending)
    head, head_n = _frequent(counts)
    top = np.argsort(-head_n[head != _END], kind="stable")[:SINGLES]
    singles = np.sort(head[head != _END][top])
    inside = np.zeros(CLASSES)
    for r in by_ending:
        inside[r["ending"]] = math.log10(r["n"] + r["v"] + 1)
    inside[_END_CLASS] = math.log10(max(1, sum(r["n"] for r in by_ending if r["ending"] == _END_CLASS)) + 1)
    shared = docs.sparkSession.sparkContext.broadcast(
        (train_classes(training, singles, total, sum(r["repeated"] for r in by_ending)), head, np.log10(head_n + 1.0)))

    def work(piece: pa.RecordBatch) -> dict:
        weights, head, head_log = shared.value
        code, ending, count = tokens(piece["text"])
        rows, target = _features(code, ending, count, len(weights)), _class_of(code, ending, singles)
        model = np.empty(len(code))
        for lo in range(0, len(code), BATCH):
            want = target[lo:lo + BATCH]
            odds, total = _classes(weights, rows[:, lo:lo + BATCH])
            # no class is impossible
            model[lo:lo + BATCH] = np.log10(np.maximum(odds[np.arange(len(want)), want], TINY) / total)
        at = np.minimum(np.searchsorted(head, code), max(0, len(head) - 1))
        frequent = head[at] == code if len(head) else np.zeros(len(code), bool)
        log_count = np.where(frequent, head_log[at], 0.0) if len(head) else np.zeros(len(code))
        # a class of one word says all; elsewhere the token has its share of the class
        model += np.where(target > ENDINGS, 0.0, log_count - inside[target])
        start = np.cumsum(count) - count
        rare = np.flatnonzero(~frequent)
        bounds = np.searchsorted(rare, np.r_[start, len(code)])
        return {"doc_id": piece["doc_id"], "n_tokens": count, "n_frequent": np.add.reduceat(frequent, start, dtype=np.int64),
                "base": np.add.reduceat(log_count, start), "model": np.add.reduceat(model, start),
                "rare": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(code[rare].view(np.int64)))}

    scored = map_texts(source, work, pa.schema([
        ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_frequent", pa.int64()), ("base", pa.float64()),
        ("model", pa.float64()), ("rare", pa.list_(pa.int64()))])).checkpoint()
    known = (scored.select("doc_id", F.explode("rare").alias("token")).join(counts, "token")
             .groupBy("doc_id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")))
    log_rare, n_rare = F.coalesce("log_rare", F.lit(0.0)), F.coalesce("n_rare", F.lit(0))
    return scored.drop("rare").join(known, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + n_rare).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + log_rare - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("model") + log_rare).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out of training."""
    held_out = remainder(F.col("doc_id"), 7) == 2
    return score_texts(read(spark, root, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
