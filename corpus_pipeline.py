"""From raw documents to packed training sequences.

Toxic documents go first, then those of low quality, then lines that repeat
earlier ones, then near duplicates; what stays is packed into sequences.
Each stage works on everything the stage before it kept, which is written
as Parquet in the shared folder in between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import line_dedup, packing, quality, simhash, toxicity
from plateflow.llm.common import read
from plateflow.llm.jobs import DECIDE_AT, tokenizer_file
from plateflow.session import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text isn't toxic; null and empty texts stay."""
    model = toxicity.train(docs, read(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("score") < DECIDE_AT).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality."""
    model = quality.train(docs, read(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).where(F.col("score") >= DECIDE_AT).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier document's or their own."""
    kept = line_dedup.remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return simhash.keep_first(docs, words=3, max_bits=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 1024, 2)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = job_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
