"""A text-preparation pipeline: from raw documents to token ids.

Documents of low quality go, then lines repeated across documents, then all but
one of each group of near-duplicates, then documents that hold benchmark
passages. What is left is encoded. Each stage takes (spark, docs, sf_dir), where
sf_dir is the folder of the stored tables, and works on all rows that the one
before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.llm import bpe, decontamination, line_dedup, line_quality, shingle_join
from geoscore.llm.common import keep_texts, read, without
from geoscore.session import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier scores as good."""
    model = line_quality.train(docs, read(spark, sf_dir, "labels"))
    return keep_texts(docs, lambda batch: line_quality.score(batch, model) >= line_quality.GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen earlier; those that had nothing else go."""
    kept = line_dedup.dedup_lines(docs).where("not emptied")
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(columns.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return without(docs, shingle_join.near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without(docs, decontamination.find_leaks(docs, read(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``[doc_id, token_ids, n_tokens]`` of every document."""
    return bpe.encode_texts(docs).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written below the shared folder and read again."""
    folder = f"{shared_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
