"""Courier feed jobs: typed load with quarantine, and the current state per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.session import input_tag
from plateflow.sources.feed import (
    MESSAGE_SCHEMA, latest_per_order, parse_feed, rejected_messages, valid_messages)
from plateflow.sources.loading import place_table, table_location, write_table
from plateflow.sources.stored import current, replace
from plateflow.sources.tables import read_table


def load_feed(feed: DataFrame, table: str = "courier_feed.messages",
              quarantine: str = "courier_feed.quarantine", location: str | None = None) -> DataFrame:
    """Write valid messages to ``table`` and malformed ones to ``quarantine``.

    Each write parses the feed anew, which costs less than keeping it.
    Returns the typed table. Rerunning replaces both tables with the same rows.
    """
    parsed = parse_feed(feed)
    write_table(rejected_messages(parsed), quarantine, "overwrite", location)
    return write_table(valid_messages(parsed), table, "overwrite", location)


# Version of the state table's layout, part of its default name.
STATE_LAYOUT = 4


def merge_state(messages: DataFrame, state_table: str = "courier_feed.delivery_state",
                location: str | None = None) -> DataFrame:
    """Merge ``messages`` into the state table ``state_table``, which holds one current row per order; returns it.

    A message counts only if its received_at is later than the order's stored
    one, so late or resent messages never replace newer state, and merging
    the same messages again leaves the same table.

    Readers of the table see the state before the merge or after it. A merge
    that stops halfway changes nothing and can simply be run again. A later
    session finds the state again at the table's place below ``location``.
    """
    spark = messages.sparkSession
    quoted, path = table_location(spark, state_table, location)
    known = current(spark, path, MESSAGE_SCHEMA).unionByName(messages.select(*MESSAGE_SCHEMA.fieldNames()))
    return place_table(spark, quoted, MESSAGE_SCHEMA, replace(latest_per_order(known), path))


def load_delivery_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, valid courier messages, written with their quarantine below the shared folder."""
    return load_feed(read_table(spark, tables_dir, "delivery_feed"))


def delivery_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every courier message with a value that does not parse, and its failing columns."""
    return rejected_messages(parse_feed(read_table(spark, tables_dir, "delivery_feed")))


def current_delivery_state(spark: SparkSession, tables_dir: str,
                           state_table: str | None = None,
                           location: str | None = None) -> DataFrame:
    """One current row per order: the valid feed merged into the state table.

    By default the state table is named after the input folder, so feeds
    from different folders never merge into one state.
    """
    table = state_table or f"courier_state_v{STATE_LAYOUT}_{input_tag(tables_dir)}.delivery_state"
    messages = valid_messages(parse_feed(read_table(spark, tables_dir, "delivery_feed")))
    return merge_state(messages, table, location)
