"""Aggregations over tumbling (fixed, non-overlapping) windows."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tillstream.functions.times import period_end, shift_timestamp
from tillstream.operators.event_time import due_time


def assign_windows(events: DataFrame, length: timedelta) -> tuple[DataFrame, list[str]]:
    """Add the end of the epoch-aligned window containing ``ts``, and also return the grouping columns."""
    windowed = events.withColumn("window_end", period_end("ts", length))
    if not events.isStreaming:
        return windowed, ["window_end"]
    return windowed.select("*", due_time(col("window_end"), events)), [
        "window_end",
        "due",
    ]


def tumbling_aggregate(
    events: DataFrame,
    length: timedelta,
    keys: Sequence[str] = (),
    *,
    count_col: str = "event_count",
    sums: Mapping[str, Column] | None = None,
    distinct: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the row count, ``sums`` and ``distinct`` non-null counts per window and key.

    ``events`` is a batch DataFrame, or a stream with a watermark on ``ts``. Streaming does not
    support exact distinct counts, so rows are first grouped by value and those groups are then
    counted. This also distributes a skewed window across many tasks.
    """
    events, window_cols = assign_windows(events, length)
    measures = {count_col: lit(1), **(sums or {})}
    if distinct:
        # Each row is copied once per distinct measure, and only the first copy adds to the sums.
        copy_index = col("_copy")
        distinct_cols = (
            when(copy_index == i, distinct[name]).alias(name)
            for i, name in enumerate(distinct)
        )
        events = (
            events.withColumn("_copy", explode(lit(list(range(len(distinct))))))
            .groupBy(*window_cols, *keys, *distinct_cols)
            .agg(
                *(
                    F.sum(when(copy_index == 0, value)).alias(name)
                    for name, value in measures.items()
                )
            )
        )
        measures = {name: col(name) for name in measures}
        measures |= {name: col(name).isNotNull().cast("int") for name in distinct}

    return (
        events.groupBy(*window_cols, *keys)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .select(
            shift_timestamp("window_end", -length).alias("window_start"),
            "window_end",
            *keys,
            *measures,
        )
    )
