"""Document fingerprints from spot signatures.

Common words are anchors. Each one starts a signature: the anchor and the next
``CHAIN`` content words after it. Articles keep these chains when text around
them changes. The first word is an anchor, and in stretches without common words
every ``GAP``-th word after the last anchor, so that short texts, lists and
languages without a word list get signatures as well. A signature that occurs
again counts again.

A fingerprint lists the hashes of all signatures, in hex. Two fingerprints are
compared by the Jaccard similarity of their whole sets. Sets are partitioned by
length, and pairs from partitions so far apart that the similarity cannot reach
``LEAST`` are given 0 without a comparison.

Null texts count as empty. Two empty texts are alike (1), an empty and another
text are not (0).
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geoscore.llm.common import _pieces, read, texts

CHAIN = 2
GAP = 8
LEAST = 0.02
# Common function words of English, German, French and Spanish.
ANCHORS = """a an and are as at be by for from has in is it of on or that the this to was were will with
aber als auch auf aus bei das dem den der des die ein eine einer er es für im ist mit nicht sich sie und von war zu
au avec ce dans de des du elle en est et il la le les mais ne par pas pour que qui se sur un une
al como con de del el en es la las lo los no para pero por que se su un una y""".split()
_WORD = re.compile(r"[^\W_]+")
_HASH = xxhash.xxh3_64_intdigest
_COMMON = np.unique(np.array([_HASH(w.encode()) for w in ANCHORS], np.uint64))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(code: np.ndarray) -> np.ndarray:
    code = (code ^ (code >> np.uint64(32))) * _MIX
    return code ^ (code >> np.uint64(29))


def word_codes(text: str) -> np.ndarray:
    """Hashes of the lower-cased words, in order."""
    words = _WORD.findall(text.lower())
    return np.fromiter(map(_HASH, words), np.uint64, len(words))


def signatures(text: str, code: np.ndarray | None = None) -> np.ndarray:
    """The set of signature hashes, ascending; ``code`` are the text's word codes if they are known."""
    code = word_codes(text) if code is None else code
    if not len(code):
        return np.array([_HASH(text.encode("utf-8", "replace"))] if text else [], np.uint64)
    at = np.searchsorted(_COMMON, code)
    common = _COMMON[np.minimum(at, len(_COMMON) - 1)] == code
    content = ~common
    common[0] = True
    anchor = _filled(np.flatnonzero(common), len(code))
    # a chain that runs past the end of the text is completed with zeros
    chain = np.concatenate([code[content], np.zeros(CHAIN, np.uint64)])
    after = np.cumsum(content)[anchor]
    found = code[anchor]
    for k in range(CHAIN):
        found = _mixed(found + chain[np.minimum(after + k, len(chain) - CHAIN)])
    found.sort()
    first = _runs(found)
    again = np.arange(len(found)) - np.repeat(first, np.diff(first, append=len(found)))
    found = _mixed(found + again.astype(np.uint64) * _MIX)
    found.sort()
    return found[_runs(found)]


def _runs(ascending: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    new = np.ones(len(ascending), bool)
    np.not_equal(ascending[1:], ascending[:-1], out=new[1:])
    return np.flatnonzero(new)


def _filled(anchor: np.ndarray, words: int) -> np.ndarray:
    """Anchors with every GAP-th word between them added, counted from the one before."""
    extra = (np.diff(anchor, append=words) - 1) // GAP
    nth = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    return np.sort(np.concatenate([anchor, np.repeat(anchor, extra) + nth * GAP]))


def fingerprint(found: np.ndarray) -> str:
    """All signature hashes."""
    return found.astype(">u8").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Jaccard similarity of two fingerprints' signature sets."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u8").astype(np.uint64) for x in (one, other))
    if not len(a) or not len(b) or abs(_length_class(len(a)) - _length_class(len(b))) > 1:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def _length_class(size: int) -> int:
    """Sets two classes apart differ in length by a factor over 1 / LEAST, so their similarity is below LEAST."""
    return int(math.log(size) / -math.log(LEAST))


def in_id_order(docs: DataFrame) -> DataFrame:
    """Documents in ranges of ascending id, each range closed by the first document of the next.

    Returns ``[doc_id, text, part, closing]``, sorted within partitions, so that every document stands
    before its successor in the same partition. The last document's successor is the first. Only one id
    per range passes through the driver.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = texts(docs)
    bounds = source.stat.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts)
    bounds = sorted({int(b) for b in bounds})
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    source = source.withColumn("part", part)
    firsts = [(r["id"], r["part"]) for r in source.groupBy("part").agg(F.min("doc_id").alias("id")).sort("part").collect()]
    before = [(i, firsts[k - 1][1]) for k, (i, _) in enumerate(firsts)]
    closing = spark.createDataFrame(before, "doc_id long, before int")
    return (source.join(F.broadcast(closing), "doc_id", "left")
            .withColumn("place", F.explode(F.expr("""filter(array(struct(part as part, false as closing),
                struct(before as part, true as closing)), p -> p.part is not null)""")))
            .select("doc_id", "text", "place.part", "place.closing")
            .repartition(parts, "part").sortWithinPartitions("part", "closing", "doc_id"))


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                     ("near_next", pa.float64())])


class Signed:
    """A text with its fingerprint, and the codes of the words that its edited version keeps.

    The edited version has the last quarter replaced. Words before the last blank ahead of it stay as they are,
    so they are read once for both.
    """

    def __init__(self, doc_id: int, text: str):
        self.doc_id, self.text, self._cut = doc_id, text, len(text) // 4
        self._same = max(text.rfind(" ", 0, len(text) - self._cut), 0)
        self._codes = word_codes(text[:self._same])
        self.print = fingerprint(signatures(text, np.concatenate([self._codes, word_codes(text[self._same:])])))

    def compared(self, following: Signed) -> tuple:
        """The result row, in which the start of ``following`` replaces the last quarter."""
        edited = self.text[:len(self.text) - self._cut] + following.text[:self._cut]
        edited_print = self.print
        if edited != self.text:
            edited_print = fingerprint(signatures(edited, np.concatenate([self._codes, word_codes(edited[self._same:])])))
        return (self.doc_id, len(self.text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), self.print,
                edited_print, likeness(self.print, edited_print), likeness(self.print, following.print))


def robustness(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of their edited versions, and how alike neighbours are.

    The edited version has its last quarter replaced by the start of the next document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Signed | None = None
        for batch in batches:
            for piece in _pieces(batch, "text"):
                rows = []
                for doc_id, text, closing in zip(piece["doc_id"].to_pylist(), piece["text"].to_pylist(),
                                                 piece["closing"].to_pylist()):
                    own = Signed(doc_id, text or "")
                    if held:
                        rows.append(held.compared(own))
                    held = None if closing else own
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(_RESULT.names, zip(*rows))), schema=_RESULT)

    return in_id_order(docs).mapInArrow(run, from_arrow_schema(_RESULT))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return robustness(read(spark, root, "documents"))
