"""The operators over a folder of tables, with the parameters used in production.

Each job takes ``(spark, tables_dir)``, reads the whole table it works on and
returns one row per row of it, or per piece, query result or vector.
Tokenizer files are found in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import (decontamination, hard_negatives, line_dedup, packing, quality, sharding, simhash, token_store,
                           toxicity, vector_codes, vector_dedup, vector_search, word_table)
from plateflow.llm.common import read
from plateflow.session import job_dir

DECIDE_AT = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size, equal texts together."""
    shards = sharding.shard_by_size(read(spark, tables_dir, "documents"), 24)
    return shards.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def find_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the numbers of the lines that repeat an earlier line of the corpus."""
    return line_dedup.repeated_lines(read(spark, tables_dir, "documents"))


def find_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector, how many others lie at cosine 0.9 or more and which group it belongs to."""
    return vector_dedup.near_vectors(read(spark, tables_dir, "embeddings"), 0.9)


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to a new compressed store and list what it holds."""
    path = job_dir(spark, "token_stores", uuid.uuid4().hex)
    token_store.write_token_store(read(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_store.read_token_store(spark, path)


def group_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint and its group of near duplicates."""
    groups = simhash.group_documents(read(spark, tables_dir, "documents"), words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences of 1024 tokens as best fit finds."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024, 2)


def check_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return word_table.round_trip(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by integer inner product, of every vector whose id is a multiple of 20."""
    return vector_search.top_k(read(spark, tables_dir, "embeddings"), F.pmod("vec_id", F.lit(20)) == 0, 20, 64)


def _held_out(folds: int, fold: int) -> Column:
    """Documents kept for measuring a model: one fold by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECIDE_AT).cast("int").alias("predicted"))


def score_documents_for_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, labels, held_out = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), _held_out(5, 0)
    return _scored(quality.score_quality(docs, quality.train(docs, labels.where(~held_out))), held_out)


def score_documents_for_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels, held_out = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), _held_out(4, 2)
    return _scored(toxicity.score_toxicity(docs, toxicity.train(docs, labels.where(~held_out))), held_out)


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for every vector, its error, and that of all vectors of its label."""
    vectors = read(spark, tables_dir, "embeddings")
    books = vector_codes.train(vectors, parts=4, entries=256, rounds=4, scale=1024)
    codes = (vector_codes.encode(vectors, books)
             .select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"))
    per_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(per_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(books.sha256() if books else None).cast("string").alias("codebooks_sha256")))


def _every(n: int) -> Column:
    """Each vector whose id is a multiple of ``n``."""
    return F.pmod("vec_id", F.lit(n)) == 0


def mine_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector. One label in seven is moved on, as mislabelled data would have it."""
    label = F.when(_every(7), (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(
        read(spark, tables_dir, "embeddings").withColumn("label", label), _every(100), positives=5, negatives=10,
        band=(30, 90), scale=256)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words it shares with benchmark items, ten in a row, and with which items."""
    found = decontamination.find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), 10)
    n_hit = decontamination.covered_words("stretches")
    return found.select("row.doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
