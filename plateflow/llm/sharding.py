"""Even shards by size: the smallest shard capacity that keeps groups of equal texts whole.

Texts fall by hash into a fixed number of bins, so equal texts share a bin
and the ordered list of bin sizes has the same length for any corpus. A
binary search finds the smallest capacity at which a greedy sweep over that
list needs no more than the wanted shards; the shards are cut there. A bin
larger than an even share of what is left gets a shard of its own first:
nothing can make that shard smaller, and the others stay even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.common import number_rows, settle

BINS_PER_SHARD = 1024


def shard_by_size(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus 8 bytes of overhead. Equal texts
    share a shard; null counts as the empty text. ``slot`` numbers a shard's
    rows from 0 without gaps, in no particular order. Repeated rows are
    placed like any others, and an empty table gives an empty result. With
    few or very uneven groups some shards may stay empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bins = shards * BINS_PER_SHARD
    rows = settle(docs.select(
        F.col(key).alias("key"), (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(body), F.lit(bins)).cast("int").alias("bin")))
    placed = rows.join(F.broadcast(bin_shards(rows.groupBy("bin").agg(F.sum("size").alias("size")), shards)), "bin")
    return (number_rows(placed, ["shard"], ["key", "text_crc32", "size"], "slot")
            .select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot"))


def bin_shards(bins: DataFrame, shards: int) -> DataFrame:
    """The shard of each bin of ``bins(bin, size)``, a table of bounded length, in bin order.

    The one row that holds the list is stored after each step; otherwise Spark
    would merge the steps and repeat the search for every bin.
    """
    listed = settle(settle(bins.agg(F.sort_array(F.collect_list(F.struct("bin", "size"))).alias("bins")))
                    .withColumn("large", _larger_than_a_share(shards)))
    rest = settle(listed.withColumn("small", F.filter("bins", lambda b: b["size"] < F.col("large.least")))
                  .withColumn("shares", F.lit(shards) - F.col("large.number")))
    rest = settle(rest.withColumn("sizes", F.transform("small", lambda b: b["size"])))
    found = settle(settle(rest.withColumn("capacity", _smallest_capacity())).withColumn("cuts", _cuts()))
    small = found.select(F.explode("small").alias("b"), "cuts").select(
        "b.bin", (F.size(F.filter("cuts", lambda c: c <= F.col("b.bin"))) - 1).cast("int").alias("shard"))
    alone = found.select(F.posexplode(F.filter("bins", lambda b: b["size"] >= F.col("large.least")))
                         .alias("n", "b"), "shares")
    return small.unionByName(alone.select("b.bin", (F.col("shares") + F.col("n")).cast("int").alias("shard")))


def _larger_than_a_share(shards: int) -> Column:
    """How many of the largest bins exceed an even share of what remains, and the least of them."""
    largest = F.slice(F.sort_array(F.transform("bins", lambda b: b["size"]), asc=False), 1, shards)
    total = F.aggregate("bins", F.lit(0).cast("long"), lambda a, b: a + b["size"])
    start = F.struct(total.alias("left"), F.lit(0).alias("number"),
                     F.lit(2**63 - 1).cast("long").alias("least"), F.lit(True).alias("more"))

    def step(a: Column, size: Column) -> Column:
        more = a["more"] & (size * (F.lit(shards) - a["number"]) > a["left"]) & (a["number"] < shards - 1)
        return F.when(more, F.struct((a["left"] - size).alias("left"), (a["number"] + 1).alias("number"),
                                     size.alias("least"), F.lit(True).alias("more"))).otherwise(
            F.struct(a["left"].alias("left"), a["number"].alias("number"),
                     a["least"].alias("least"), F.lit(False).alias("more")))

    return F.aggregate(largest, start, step)


def _smallest_capacity() -> Column:
    """Binary search for the least capacity at which a greedy sweep needs no more than ``shares`` shards."""
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, s: a + s)
    largest = F.coalesce(F.array_max("sizes"), F.lit(0)).cast("long")
    even = F.ceil(total / F.col("shares")).cast("long")
    start = F.struct(F.greatest(even, largest).alias("low"), (even + largest).alias("high"))

    def needed(capacity: Column) -> Column:
        return F.aggregate(
            "sizes", F.struct(F.lit(1).alias("shards"), F.lit(0).cast("long").alias("held")),
            lambda a, s: F.when(a["held"] + s <= capacity,
                                F.struct(a["shards"].alias("shards"), (a["held"] + s).alias("held")))
            .otherwise(F.struct((a["shards"] + 1).alias("shards"), s.alias("held"))),
            lambda a: a["shards"])

    def step(r: Column, _: Column) -> Column:
        middle = F.shiftright(r["low"] + r["high"], 1)
        return (F.when(r["low"] >= r["high"], r)
                .when(needed(middle) <= F.col("shares"), F.struct(r["low"].alias("low"), middle.alias("high")))
                .otherwise(F.struct((middle + 1).alias("low"), r["high"].alias("high"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(62)), start, step, lambda r: r["high"])


def _cuts() -> Column:
    """The first bin of each shard, found by the same sweep at the chosen capacity."""
    start = F.struct(F.lit(0).cast("long").alias("held"), F.array(F.lit(-1)).alias("cuts"))
    return F.aggregate(
        "small", start,
        lambda a, b: F.when(a["held"] + b["size"] <= F.col("capacity"),
                            F.struct((a["held"] + b["size"]).alias("held"), a["cuts"].alias("cuts")))
        .otherwise(F.struct(b["size"].alias("held"), F.array_append(a["cuts"], b["bin"]).alias("cuts"))),
        lambda a: a["cuts"])
