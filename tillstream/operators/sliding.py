"""Sliding window counts and rankings whose cost does not grow with the window overlap.

Spark's built-in sliding window duplicates each event into all its windows, up to 720 of them here.
This module indexes the windows and operates on index ranges instead:

* A *span* is the range of windows, ``first_window`` to ``last_window``, that a set of events counts
  towards. Spans are split into *blocks* of consecutive windows, so that each key and block is a
  small, independent group.
* A *run* is a range of windows in which a key's count is constant. Runs are computed with a
  cumulative sum over the span boundaries.

Only the final step explodes the ranges into one row per window.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillstream.functions.times import bucket, bucket_start, floor_div, shift_timestamp
from tillstream.operators.ranking import top_n_per_group
from tillstream.session import get_shuffle_partitions

# With blocks of four window lengths, one span in four is split across two blocks.
_WINDOW_LENGTHS_PER_BLOCK = 4


@dataclass(frozen=True)
class SlidingWindows:
    """Fixed-length sliding windows. Window ``n`` starts ``n`` slides after the epoch."""

    length: timedelta
    slide: timedelta

    def __post_init__(self):
        if min(self.length, self.slide) <= timedelta(0):
            raise ValueError("window length and slide must be positive")

    def first(self, ts: Column | str) -> Column:
        """Return the index of the first window that ends after ``ts``."""
        return bucket(shift_timestamp(ts, -self.length), self.slide) + 1

    def last(self, ts: Column | str) -> Column:
        """Return the index of the last window that starts at or before ``ts``."""
        return bucket(ts, self.slide)

    def start(self, window_index: Column) -> Column:
        return bucket_start(window_index, self.slide)

    def end(self, window_index: Column) -> Column:
        return shift_timestamp(self.start(window_index), self.length)

    def per_block(self, block_duration: timedelta | None = None) -> int:
        """Return the number of windows per block."""
        return math.ceil(
            (block_duration or _WINDOW_LENGTHS_PER_BLOCK * self.length) / self.slide
        )


def count_sliding(
    events: DataFrame, windows: SlidingWindows, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the event ``count`` per window and key. Empty windows are omitted."""
    return explode_windows(
        merge_spans_into_runs(count_event_spans(events, windows, keys), keys), windows
    )


def count_event_spans(
    events: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    block_duration: timedelta | None = None,
) -> DataFrame:
    """Return the event ``count`` per key and span."""
    spans = events.select(
        *keys,
        windows.first("ts").alias("first_window"),
        windows.last("ts").alias("last_window"),
    )
    block_spans = split_spans_by_block(spans, windows.per_block(block_duration))
    return block_spans.groupBy(block_spans.columns).count()


def sum_spans(
    spans: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Split arbitrary spans by block and sum the measures per key and window range."""
    return _sum_identical_spans(
        split_spans_by_block(spans, windows.per_block()), keys, measures
    )


def sum_spans_with_distinct(
    spans: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    value_col: str,
    distinct_count_col: str,
) -> DataFrame:
    """Sum spans across ``value_col``, counting its distinct non-null values in ``distinct_count_col``.

    To avoid double counting, each span is trimmed for the distinct count to the windows that
    earlier spans of the same value do not cover.
    """
    first_window = col("first_window")
    window_spec = Window.partitionBy(*keys, value_col, "block").orderBy(
        first_window, "last_window"
    )
    first_uncovered = greatest(first_window, lag("last_window").over(window_spec) + 1)
    full_span = struct(first_window, *measures, lit(0).alias(distinct_count_col))
    trimmed_span = struct(
        col("_not_reached").alias("first_window"),
        *(lit(0).alias(name) for name in measures),
        lit(1).alias(distinct_count_col),
    )
    combined_spans = (
        spans.withColumn(
            "_not_reached", when(col(value_col).isNotNull(), first_uncovered)
        )
        .select(*keys, "block", "last_window", inline(array(full_span, trimmed_span)))
        .filter(first_window <= col("last_window"))
    )
    return _sum_identical_spans(combined_spans, keys, [*measures, distinct_count_col])


def merge_spans_into_runs(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("count",)
) -> DataFrame:
    """Sum overlapping spans into runs, dropping runs in which every measure is 0."""

    def build_boundary(window_index: Column, sign: int) -> Column:
        delta_cols = ((sign * col(name)).alias(name) for name in measures)
        return struct(window_index.alias("first_window"), *delta_cols)

    boundaries = array(
        build_boundary(col("first_window"), 1),
        build_boundary(col("last_window") + 1, -1),
    )
    deltas = _spread(spans, *keys, "block").select(*keys, "block", inline(boundaries))
    window_spec = Window.partitionBy(*keys, "block").orderBy("first_window")
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = deltas.select(
        *keys,
        "first_window",
        (lead("first_window").over(window_spec) - 1).alias("last_window"),
        *(F.sum(name).over(cumulative_spec).alias(name) for name in measures),
    )
    # When several deltas fall on the same window, only the last one starts a non-empty run.
    has_windows = col("first_window") <= col("last_window")
    return runs.filter(has_windows & (greatest(lit(0), *measures) > 0))


def explode_windows(runs: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode each run into one row per window, with ``window_start`` and ``window_end``."""
    window_index = col("_window")
    return (
        runs.withColumn("_window", explode(sequence("first_window", "last_window")))
        .withColumns(
            {
                "window_start": windows.start(window_index),
                "window_end": windows.end(window_index),
            }
        )
        .drop("_window", "first_window", "last_window")
    )


def top_n_per_window(
    runs: DataFrame,
    windows: SlidingWindows,
    item_col: str,
    n: int,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Return each window's top ``n`` items by ``count`` with their ``rank``. The smaller item wins ties.

    Among runs with the same window range, only the top ``n`` can rank in any of those windows.
    Pruning the rest before exploding bounds the rows per window regardless of item cardinality.
    """
    order_by = [desc("count"), item_col]
    range_keys = [*group_keys, "first_window", "last_window"]
    candidates = _spread(top_n_per_group(runs, range_keys, order_by, n), "last_window")
    return top_n_per_group(
        explode_windows(candidates, windows), ["window_end", *group_keys], order_by, n
    )


def split_spans_by_block(spans: DataFrame, block_size: int) -> DataFrame:
    """Split each span into one row per ``block`` of ``block_size`` windows that it overlaps."""
    first = col("first_window")
    last = col("last_window")
    block_start = col("block") * block_size
    return (
        spans.filter(first <= last)
        .withColumn(
            "block",
            explode(
                sequence(floor_div(first, block_size), floor_div(last, block_size))
            ),
        )
        .withColumn("first_window", greatest(first, block_start))
        .withColumn("last_window", least(last, block_start + block_size - 1))
    )


def _sum_identical_spans(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in measures)
    return spans.groupBy(*keys, "block", "first_window", "last_window").agg(*totals)


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    # These rows are about to be exploded, so AQE must not coalesce partitions by their current size.
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
