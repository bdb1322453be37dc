"""Labelled documents that models are fitted on."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.common import settle


def known_labels(labels: DataFrame, label: str, key: str = "doc_id") -> DataFrame:
    """``(_key, _label)``: every key with its label 0 or 1, once. Null labels and keys are ignored."""
    return (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
            .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).distinct())


def sample_documents(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id",
                     text: str = "text") -> tuple[DataFrame, dict[int, int]]:
    """``(_label, _text)`` of about ``most`` documents for each of the labels 0 and 1, and how many labels there are.

    Labels are drawn first and stored, so that only as many rows as wanted
    are sent to the executors. Null
    labels and keys are ignored; null texts count as empty.
    """
    known = known_labels(labels, label, key)
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    # a hash of the key draws the same documents however the rows are stored
    chance = F.pmod(F.xxhash64("_key"), F.lit(1_000_003)) / 1_000_003
    share = functools.reduce(lambda others, kind: others.when(F.col("_label") == kind, most / counts[kind]), counts, F)
    drawn = known.where(chance < share) if counts else known
    found = (docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
             .join(F.broadcast(settle(drawn)), "_key").select("_label", "_text"))
    return found, {0: counts.get(0, 0), 1: counts.get(1, 0)}
