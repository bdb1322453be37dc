"""Reusable column expressions built from Spark's built-in functions."""

from plateflow.functions.columns import (
    changed_item, elapsed_micros, fully_changed_item, micros_to_minutes, padded_weekday, list_pieces, ID_PIECE,
    plain_item, topping_ids, week_of_month, weeks_from_anchor,
    week_start, last_day_of_month,
)
