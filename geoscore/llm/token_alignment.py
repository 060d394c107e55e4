"""Alignment of two tokenizers over the same texts.

Both tokenizers cover the bytes of a text. Where a token of each ends at the
same byte, the text is cut; the tokens between two cuts form a group, and every
pair of an A and a B token of a group is linked. Texts are first divided into
words that no token leaves, and each distinct word is aligned once a task: one
state vector moves the A and B pointers of all new words at the same time,
drops the finished ones and emits a group wherever both pointers meet.

How many texts hold an id pair is counted over the whole corpus. The counts of
pairs that many texts hold are joined by broadcast while they are few enough.
All other pairs are rare by choice of that bound, so the shuffle join for them
has no hot key; if only pairs of one text are left, no join is needed.

A null or empty text has no tokens, like a text whose bytes either tokenizer
does not keep. Every row has its own result and counts as a text of its own,
so repeated rows are aligned and counted alike. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.llm.common import map_texts, read, texts
from geoscore.llm.word_encoding import CUT, WordEncoder, tokenizer_file
from geoscore.session import shared_dir

FILE_A = "byte_bpe_50k.json"
FILE_B = "piece_bpe_32k.model"
# pairs with their counts that are sent to every executor: some 60 MB
FREQUENT_PAIRS = 1_000_000
# words that a task remembers, and their characters: about 100 MB
KNOWN_WORDS = 200_000
KNOWN_CHARS = 4_000_000
# new words, and bytes of text, that are aligned at a time
LEARNED_WORDS = 50_000
ALIGNED_BYTES = 1_000_000
# a group with more links is counted by distinct ids instead of link by link
LISTED_LINKS = 256


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, counts_a: np.ndarray, counts_b: np.ndarray) -> np.ndarray:
    """Groups of all texts as rows ``text, first A, end A, first B, end B``, in text order.

    ``ends_*`` are the byte ends of the tokens of all texts laid end to end, ``counts_*`` their numbers a text.
    """
    stop_a, stop_b = np.cumsum(counts_a), np.cumsum(counts_b)
    live = np.flatnonzero(counts_a)
    a, b = (stop_a - counts_a)[live], (stop_b - counts_b)[live]
    # one column a text: its number, the open group's first tokens, both pointers, the end of its A tokens
    state = np.stack([live, a, b, a, b, stop_a[live]])
    groups = []
    while state.shape[1]:
        text, first_a, first_b, a, b, stop = state
        end_a, end_b = ends_a[a], ends_b[b]
        met = end_a == end_b
        state[3] += end_a <= end_b
        state[4] += end_b <= end_a
        groups.append(np.stack([text, first_a, a, first_b, b])[:, met])
        state[1, met], state[2, met] = a[met], b[met]
        if (a == stop).any():
            state = state[:, a < stop]
    if not groups:
        return np.zeros((0, 5), np.int64)
    found = np.concatenate(groups, axis=1)
    return found[:, np.argsort(found[1])].T


def linked_ids(ids_a: np.ndarray, ids_b: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Linked id pairs as ``text, A id, B id, links``; a pair may come in several rows."""
    text, a0, a1, b0, b1 = groups.T
    wide, size = b1 - b0, (a1 - a0) * (b1 - b0)
    listed = size <= LISTED_LINKS
    group = np.repeat(np.flatnonzero(listed), size[listed])
    place = np.arange(len(group)) - np.repeat(np.cumsum(size[listed]) - size[listed], size[listed])
    rows = [(text[group], ids_a[a0[group] + place // wide[group]], ids_b[b0[group] + place % wide[group]],
             np.ones(len(group), np.int64))]
    for k in np.flatnonzero(~listed):
        one, n_one = np.unique(ids_a[a0[k]:a1[k]], return_counts=True)
        other, n_other = np.unique(ids_b[b0[k]:b1[k]], return_counts=True)
        rows.append((np.full(len(one) * len(other), text[k]), np.repeat(one, len(other)), np.tile(other, len(one)),
                     np.outer(n_one, n_other).ravel()))
    return tuple(np.concatenate(column) for column in zip(*rows))


class Aligner:
    """Aligns texts by their words and remembers short words."""

    def __init__(self, a: WordEncoder, b: WordEncoder):
        self._a, self._b = a, b
        ids_a, ids_b = [str(k) for k in range(len(a.token_bytes))], [str(k) for k in range(len(b.token_bytes))]
        # each id with what follows it: inside a side, at a side's end, at a word's end
        self._written = [k + end for ids, ends in ((ids_a, ",|"), (ids_b, ",;\n")) for end in ends for k in ids]
        self._forget()

    def _forget(self) -> None:
        self._known, self._groups, self._chars = {}, [], 0
        self._stats = np.zeros((0, 5), np.int64)  # A tokens, B tokens, groups, links, 1 if the bytes are kept
        self._first = np.zeros(1, np.int64)  # a word's first row in _pairs
        self._pairs = np.zeros((0, 2), np.int64)  # A id * B ids + B id, links

    def _learn(self, words: list[str]) -> None:
        ids_a, n_a, same_a = self._a.encode(words)
        ids_b, n_b, same_b = self._b.encode(words)
        kept = same_a & same_b
        ids_a, ids_b = ids_a[np.repeat(kept, n_a)], ids_b[np.repeat(kept, n_b)]
        n_a, n_b = n_a * kept, n_b * kept
        groups = merge_in_lockstep(np.cumsum(self._a.sizes[ids_a]), np.cumsum(self._b.sizes[ids_b]), n_a, n_b)
        text, a0, a1, b0, b1 = groups.T
        # a group's A tokens stand behind all earlier B tokens, its B tokens behind its A tokens
        written = np.empty(len(ids_a) + len(ids_b), np.int64)
        last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        last_a[a1 - 1], last_b[b1 - 1] = 1, 1
        last_b[np.cumsum(n_b)[kept] - 1] = 2
        size_a, size_b = len(self._a.token_bytes), len(self._b.token_bytes)
        written[np.arange(len(ids_a)) + np.repeat(b0, a1 - a0)] = ids_a + last_a * size_a
        written[np.arange(len(ids_b)) + np.repeat(a1, b1 - b0)] = ids_b + last_b * size_b + 2 * size_a
        lines = iter("".join(map(self._written.__getitem__, written.tolist())).split("\n"))
        word, a, b, links = linked_ids(ids_a, ids_b, groups)
        order = np.argsort(word, kind="stable")
        n = len(words)
        stats = np.stack([n_a, n_b, np.bincount(text, minlength=n), np.bincount(word, links, n).astype(np.int64), kept], axis=1)
        self._known.update(zip(words, range(len(self._groups), len(self._groups) + n)))
        self._chars += sum(map(len, words))
        self._groups += [next(lines) if k else "" for k in kept.tolist()]
        self._stats = np.concatenate([self._stats, stats])
        self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(np.bincount(word, minlength=n))])
        self._pairs = np.concatenate([self._pairs, np.stack([a * size_b + b, links], axis=1)[order]])

    def align(self, texts: list[str]) -> dict:
        """Columns of ``align_texts`` for these texts."""
        words = [CUT.split(" " + t) if t else [] for t in texts]
        if len(self._known) > KNOWN_WORDS or self._chars > KNOWN_CHARS:
            self._forget()
        new = list(set().union(*words) - self._known.keys())
        for k in range(0, len(new), LEARNED_WORDS):
            self._learn(new[k:k + LEARNED_WORDS])
        at = [list(map(self._known.__getitem__, w)) for w in words]
        count = np.array([len(w) for w in at], np.int64)
        row, flat = np.repeat(np.arange(len(texts)), count), np.fromiter(chain.from_iterable(at), np.int64, count.sum())
        kept = np.bincount(row, 1 - self._stats[flat, 4], len(texts)) == 0
        n_a, n_b, n_groups, n_links = (np.where(kept, np.bincount(row, self._stats[flat, c], len(texts)), 0).astype(np.int64)
                                       for c in range(4))
        listed = [";".join(map(self._groups.__getitem__, w)) if k else "" for w, k in zip(at, kept)]
        # the pairs of all words of a text, each pair once
        row, flat = row[kept[row]], flat[kept[row]]
        size = self._first[flat + 1] - self._first[flat]
        place = np.arange(size.sum()) + np.repeat(self._first[flat] - np.cumsum(size) + size, size)
        span = len(self._a.token_bytes) * len(self._b.token_bytes)
        pair, which = np.unique(np.repeat(row, size) * span + self._pairs[place, 0], return_inverse=True)
        links = np.bincount(which, self._pairs[place, 1], len(pair))
        offsets = pa.array(np.searchsorted(pair, np.arange(len(texts) + 1) * span), pa.int32())

        def lists(values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))

        b_ids = len(self._b.token_bytes)
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups": listed,
                "a": lists(pair % span // b_ids), "b": lists(pair % b_ids), "links": lists(links)}


@lru_cache(maxsize=1)
def _aligner(a: tuple[str, bytes], b: tuple[str, bytes]) -> Aligner:
    """One aligner a Python worker, kept for its later tasks."""
    return Aligner(WordEncoder(*a, special_as_text=True), WordEncoder(*b, special_as_text=True))


_COUNTS = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64())]
_PAIRS = [(name, pa.list_(pa.int32())) for name in ("a", "b", "links")]


def align_texts(docs: DataFrame, file_a: str = FILE_A, file_b: str = FILE_B, folder: str | None = None,
                digest: bool = False) -> DataFrame:
    """Alignment of every text: token, group and link counts, groups, and linked id pairs.

    ``groups`` lists the ids of both sides as ``a1,a2|b1;a3|b2,b3``; with ``digest``, ``groups_sha256``
    stands in its place. ``a``, ``b`` and ``links`` hold the distinct id pairs and how often each is linked.
    Special tokens' strings within a text are ordinary text.
    """
    a, b = tokenizer_file(file_a, folder), tokenizer_file(file_b, folder)

    def work(piece: pa.RecordBatch) -> dict:
        out = _aligner(a, b).align([t or "" for t in piece["text"].to_pylist()])
        out["groups_sha256"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in out["groups"]]
        return {"doc_id": piece["doc_id"], **out}

    listed = ("groups_sha256" if digest else "groups", pa.string())
    return map_texts(texts(docs), work, pa.schema([*_COUNTS, listed, *_PAIRS]), piece_bytes=ALIGNED_BYTES)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``[a, b, n_docs]``: how many texts hold each id pair linked."""
    return aligned.select(F.inline(F.arrays_zip("a", "b"))).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_docs"))


def alignment_support(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Aligned texts with ``n_best`` and ``count_sum`` in place of their pairs.

    ``count_sum`` adds up the corpus-wide count of each link's id pair. ``n_best`` counts the links whose
    pair has the highest count of all pairs with its A id, ties included.
    """
    spark = aligned.sparkSession
    stored = f"{shared_dir(spark)}/aligned-{uuid.uuid4().hex}"
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    aligned = spark.read.parquet(stored)
    counts = pair_counts(aligned).checkpoint()
    # one row for each A id: no more than its vocabulary has
    best = F.broadcast(counts.groupBy("a").agg(F.max("n_docs").alias("best")))
    # the least power of two from which on the pairs are few enough to be sent to all executors
    sizes = {r["size"]: r["pairs"] for r in counts.groupBy(F.floor(F.log2("n_docs")).alias("size"))
             .agg(F.count(F.lit(1)).alias("pairs")).collect()}
    low = 1
    while sum(n for size, n in sizes.items() if size >= low) > frequent_pairs:
        low += 1
    pairs = aligned.select("_row", F.inline(F.arrays_zip("a", "b", "links")))
    pairs = pairs.join(F.broadcast(counts.where(F.col("n_docs") >= 2 ** low)), ["a", "b"], "left")
    if low > 1:
        rare = counts.where(F.col("n_docs") < 2 ** low)
        pairs = (pairs.where(F.col("n_docs").isNotNull())
                 .unionByName(pairs.where(F.col("n_docs").isNull()).drop("n_docs").join(rare.hint("merge"), ["a", "b"])))
    n_docs = F.coalesce("n_docs", F.lit(1))
    sums = (pairs.join(best, "a").groupBy("_row")
            .agg(F.sum(F.when(n_docs == F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("links") * n_docs).alias("count_sum")))
    listed = next(c for c in aligned.columns if c.startswith("groups"))
    return (aligned.join(sums, "_row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), listed))


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Alignment figures of all documents."""
    return alignment_support(align_texts(read(spark, root, "documents"), digest=True))
