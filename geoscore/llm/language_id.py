"""Language identification with bit-sliced Bloom filters over character n-grams.

Every slot of the filter holds one bit per language. Looking an n-gram up ANDs
the slots of its hashes, which leaves the set of all languages that contain it.
A text's language is the one found for most of its n-grams, after taking away
the hits that the filter's fill alone would give by chance.

An n-gram belongs to a language if its share there is at least ``DOMINANCE`` of
its largest share in any language, so stray foreign words do not fill the
filter. The n-grams come from at most ``PER_LANGUAGE`` labelled documents of
each language, picked by a hash of the id; whole texts are read, in training
and in prediction.

A text that is null or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoscore.llm.common import map_texts, read, remainder, texts

GRAM = 4
PER_LANGUAGE = 2_000
MIN_COUNT = 3
DOMINANCE = 0.25
SLOTS_PER_GRAM = 8
UNDETERMINED = "und"
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
# no letter has a code above these
_LETTER = np.array([chr(c).isalpha() for c in range(0x40000)])


def grams(batch: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """n-gram codes of all texts, the row of each code, and the letters in each row.

    Runs of other characters than letters count as one space around words.
    """
    codes = [np.frombuffer(f" {(t or '').lower()} ".encode("utf-32-le", "replace"), np.uint32) for t in batch]
    row = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    char = np.concatenate(codes) if codes else np.zeros(0, np.uint32)
    letter = _LETTER[np.minimum(char, len(_LETTER) - 1)]
    letters = np.bincount(row[letter], minlength=len(batch))
    keep = letter | np.concatenate([[True], letter[:-1] | (row[1:] != row[:-1])])
    char, row = np.where(letter, char, 32)[keep].astype(np.uint64), row[keep]
    if len(char) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), letters
    n = len(char) - GRAM + 1
    gram = char[:n].copy()
    for k in range(1, GRAM):
        gram = (gram << np.uint64(16)) ^ char[k:n + k]
    inside = row[:n] == row[GRAM - 1:]
    return gram[inside], row[:n][inside], letters


def _slot(gram: np.ndarray, which: int, bits: int) -> np.ndarray:
    return ((gram * _MIX[which]) >> np.uint64(64 - bits)).astype(np.int64)


class LanguageFilter:
    """``slices`` holds one array of 64-language words per slice; ``chance`` the false-positive rate by language."""

    def __init__(self, languages: list[str], gram: np.ndarray, part: np.ndarray, mask: np.ndarray):
        self.languages = languages
        self.bits = max(10, int(np.ceil(np.log2(max(1, len(gram)) * SLOTS_PER_GRAM))))
        self.slices = np.zeros((max(1, -(-len(languages) // 64)), 1 << self.bits), np.uint64)
        for which in range(len(_MIX)):
            np.bitwise_or.at(self.slices, (part, _slot(gram, which, self.bits)), mask)
        fill = np.array([self._has(self.slices[n // 64], n).mean() for n in range(len(languages))])
        self.chance = fill ** len(_MIX)

    @staticmethod
    def _has(words: np.ndarray, n: int) -> np.ndarray:
        return (words >> np.uint64(n % 64)) & np.uint64(1)

    def predict(self, batch: list[str | None]) -> tuple[list[str], np.ndarray]:
        gram, row, letters = grams(batch)
        if not self.languages:
            return [UNDETERMINED] * len(batch), np.zeros(len(batch))
        at = [_slot(gram, which, self.bits) for which in range(len(_MIX))]
        total = np.maximum(np.bincount(row, minlength=len(batch)), 1)
        share = np.zeros((len(self.languages), len(batch)))
        for part, words in enumerate(self.slices):
            found = words[at[0]] & words[at[1]]
            for n in range(part * 64, min(len(self.languages), part * 64 + 64)):
                share[n] = np.bincount(row, self._has(found, n), minlength=len(batch)) / total
        share = np.clip((share - self.chance[:, None]) / np.maximum(1 - self.chance[:, None], 1e-9), 0, 1)
        best = share.argmax(axis=0)
        score = np.where(letters > 0, share.max(axis=0) / np.maximum(share.sum(axis=0), 1e-9), 0.0)
        return [self.languages[b] if n else UNDETERMINED for b, n in zip(best, letters)], score


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageFilter:
    """Learn a filter from rows of ``doc_id, text, lang``; the number of languages is taken as small."""
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageFilter([], *(np.zeros(0, t) for t in (np.uint64, np.int64, np.uint64)))
    picked = F.lit(False)
    number = F.lit(None).cast("int")
    for n, lang in enumerate(languages):
        share = min(1.0, per_language / counts[lang])
        chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(share * 1_000_003)
        picked = picked | ((F.col("lang") == lang) & chosen)
        number = F.when(F.col("lang") == lang, n).otherwise(number)
    sample = labelled.where(picked).select(number.alias("lang"), "text")

    def count(piece: pa.RecordBatch) -> dict:
        gram, row, _ = grams(piece["text"].to_pylist())
        lang = piece["lang"].to_numpy()[row]
        order = np.lexsort((gram, lang))
        gram, lang = gram[order], lang[order]
        first = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (lang[1:] != lang[:-1])][:len(gram)])
        return {"gram": gram[first].view(np.int64), "lang": lang[first], "n": np.diff(np.r_[first, len(gram)])}

    seen = (map_texts(sample, count, pa.schema([("gram", pa.int64()), ("lang", pa.int32()), ("n", pa.int64())]))
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    total = seen.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = (seen.join(F.broadcast(total), "lang").withColumn("share", F.col("n") / F.col("total"))
            .where(F.col("n") >= MIN_COUNT)
            .withColumn("top", F.max("share").over(Window.partitionBy("gram")))
            .where(F.col("share") >= F.col("top") * DOMINANCE)
            .groupBy("gram", F.floor(F.col("lang") / 64).cast("int").alias("part"))
            .agg(F.bit_or(F.expr("shiftleft(1L, lang % 64)")).alias("mask")).toPandas())
    return LanguageFilter(languages, kept["gram"].to_numpy(np.int64).view(np.uint64), kept["part"].to_numpy(np.int64),
                          kept["mask"].to_numpy(np.int64).view(np.uint64))


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``[doc_id, lang_pred, score]`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(piece: pa.RecordBatch) -> dict:
        lang, score = shared.value.predict(piece["text"].to_pylist())
        return {"doc_id": piece["doc_id"], "lang_pred": lang, "score": score}

    return map_texts(texts(docs), work,
                     pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents; a third of them is held out of training."""
    docs = read(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
