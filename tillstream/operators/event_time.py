"""Track event-time progress, by arrival order in batch and by the watermark in streaming."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from tillstream.functions.times import MICROSECOND, floor_div, shift_timestamp
from tillstream.operators.joins import materialize_and_broadcast_if_small
from tillstream.operators.ordered import max_before, ordered_scan


def with_max_event_time(
    df: DataFrame, *keys: str, since: Column | None = None
) -> DataFrame:
    """Add ``clock``: the maximum ``ts`` that arrived before each row, null for the first row.

    Rows with a null ``ts`` are dropped. ``since`` is the maximum event time from previous batches.
    """
    valid_df = df.filter(col("ts").isNotNull())
    scanned_df = ordered_scan(valid_df, keys, ["seq"], clock=max_before(col("ts")))
    return (
        scanned_df
        if since is None
        else scanned_df.withColumn("clock", greatest("clock", since))
    )


def compute_local_medians(
    df: DataFrame, radius: int, tolerance: timedelta
) -> DataFrame:
    """Return ``number``, ``ts`` and the rolling median ``feed_ts`` for candidate outlier rows.

    Candidates are all rows whose ``ts`` may differ from ``feed_ts`` by more than ``tolerance``.
    Rows must be numbered consecutively, and ``feed_ts`` is the lower median timestamp within
    ``radius`` rows. Blocks of rows with a narrow time range are pruned before the shuffle. Finding
    them takes an extra scan of ``df``, so materialize an expensive input first.
    """
    block_size = max(radius, 1)
    row_block_id = floor_div(col("number"), block_size)
    # Look two blocks each way: a row feeds the medians of adjacent blocks, which may be outliers
    # relative to their own adjacent blocks.
    block_id = col("stretch")
    candidate_blocks = (
        df.groupBy(row_block_id.alias("stretch"))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        .withColumn("stretch", explode(sequence(block_id - 2, block_id + 2)))
        .groupBy("stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .filter(col("last") > shift_timestamp("first", tolerance))
    )
    pruned_df = df.join(
        materialize_and_broadcast_if_small(candidate_blocks.select("stretch")),
        row_block_id == block_id,
        "left_semi",
    )
    neighborhoods = (
        pruned_df.select(
            explode(sequence(row_block_id - 1, row_block_id + 1)).alias("stretch"),
            "number",
            "ts",
        )
        .groupBy("stretch")
        .agg(sort_array(collect_list(struct("ts", "number"))).alias("near"))
        .filter(array_max("near.ts") > shift_timestamp(array_min("near.ts"), tolerance))
    )
    timestamps = F.filter(
        "near", lambda neighbor: F.abs(neighbor["number"] - col("number")) <= radius
    )["ts"]
    return (
        neighborhoods.select("*", inline("near"))
        .filter(row_block_id == block_id)
        .select(
            "number",
            "ts",
            get(timestamps, shiftright(size(timestamps) - 1, 1)).alias("feed_ts"),
        )
    )


def after_epoch(timestamp: Column | str) -> Column:
    """Clamp ``timestamp`` to at least one second after the epoch.

    Spark's watermark starts at the epoch, so timestamps at or before it would always be late.
    """
    return greatest(timestamp, timestamp_seconds(lit(1)))


def due_time(timestamp: Column, stream_df: DataFrame) -> Column:
    """Build a grouping key ``due`` whose group is emitted when the watermark reaches ``timestamp``.

    Spark identifies an aggregation's event-time key by the metadata that ``withWatermark`` sets on
    ``ts``, so that metadata is copied to the derived column.
    """
    return after_epoch(timestamp).alias("due", metadata=stream_df.schema["ts"].metadata)


def buffer_until_watermark(stream_df: DataFrame) -> DataFrame:
    """Buffer each row until the watermark passes its ``ts``, or reaches it if ``is_mark`` is true.

    Duplicate rows are collapsed and counted in ``copies``, which is summed if the input already has
    it. State is keyed by the whole row, which spreads a hot user or order across all tasks.
    """
    other_columns = stream_df.drop("ts", "copies").columns
    due_ts = when(col("is_mark"), col("ts")).otherwise(
        shift_timestamp("ts", MICROSECOND)
    )
    copies = col("copies") if "copies" in stream_df.columns else lit(1).alias("copies")
    return (
        stream_df.select(
            *other_columns,
            unix_micros("ts").alias("micros"),
            due_time(due_ts, stream_df),
            copies
        )
        .groupBy(*other_columns, "micros", "due")
        .agg(F.sum("copies").alias("copies"))
        .select(*other_columns, timestamp_micros("micros").alias("ts"), "copies")
    )
