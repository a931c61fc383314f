"""Run a batch plan on each event-time range once the watermark has passed it."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, unix_micros

from tillstream.functions.times import MICROSECOND, from_micros, micros, shift_timestamp
from tillstream.operators.event_time import buffer_until_watermark
from tillstream.operators.rows import get_schema_ddl, union_all
from tillstream.operators.sliding import (
    SlidingWindows,
    split_spans_by_block,
    explode_windows,
    merge_spans_into_runs,
)
from tillstream.sources.batch_log import BatchLog
from tillstream.sources.feeds import Feed
from tillstream.streaming.carried import CarryOverValue
from tillstream.streaming.gate import WatermarkFilter
from tillstream.streaming.job import END_OF_TIME, BatchHandler, StreamJob


@dataclass(frozen=True)
class FinalizedBatch:
    """All ``rows`` in the event-time range from ``start`` to ``end``, plus the lookback before it.

    Duplicate rows are collapsed into one, with their count in ``copies``.
    """

    rows: DataFrame
    start: Column
    end: Column

    def holds(self, ts: Column) -> Column:
        """Check if ``ts`` is in ``[start, end)``, so only one batch emits a result decided then."""
        return (ts >= self.start) & (ts < self.end)


def foreach_finalized_batch(
    job: StreamJob,
    watermark_filters: Sequence[WatermarkFilter],
    lookback: timedelta,
    handler: Callable[[FinalizedBatch, int], None],
) -> None:
    """Register a query that passes the filtered rows to ``handler`` in event-time order.

    Each row is buffered once in the state store until the slowest input's watermark passes it.
    Emitted rows needed for later lookbacks are saved to a table, of which only the most recent
    batches are read.
    """
    buffered_df = buffer_until_watermark(
        union_all(
            watermark_filter.with_marks() for watermark_filter in watermark_filters
        )
    )
    lookback_log = job.state("recent", get_schema_ddl(buffered_df.drop("is_mark")))
    progress = CarryOverValue(job, "releases")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        end = batch_df.filter("is_mark").agg(F.max(unix_micros("ts"))).first()[0]
        start, retained_batches = progress.before(batch_id) or (-END_OF_TIME, [])
        retained_batches = [
            (prior_id, prior_end)
            for prior_id, prior_end in retained_batches
            if prior_end > start - micros(lookback)
        ]
        lookback_log.drop_own_batches(before=min([batch_id, *dict(retained_batches)]))

        events_df = batch_df.filter(~col("is_mark")).drop("is_mark")
        lookback_df = lookback_log.batches(dict(retained_batches)).filter(
            in_lookback(start)
        )
        handler(
            FinalizedBatch(
                events_df.unionByName(lookback_df), from_micros(start), from_micros(end)
            ),
            batch_id,
        )
        if lookback and end < END_OF_TIME:
            lookback_log.append(
                events_df.filter(in_lookback(end)).hint("rebalance"), batch_id
            )
            retained_batches.append((batch_id, end))
        progress.record(batch_id, (end, retained_batches))

    def in_lookback(boundary_micros: int) -> Column:
        return col("ts") >= from_micros(boundary_micros - micros(lookback))

    job.each_release("settled", buffered_df, process_batch)


def foreach_closed_window(
    job: StreamJob,
    feed: Feed,
    stream: DataFrame,
    windows: SlidingWindows,
    delay: timedelta,
    handler: BatchHandler,
    *,
    keys: Sequence[Column | str] = (),
    wanted: Column | None = None,
    open_gate: Callable[[WatermarkFilter], object] = WatermarkFilter.opened,
) -> None:
    """Register the queries that pass the spans of newly closed windows to ``handler``.

    State is one count per key and pane, regardless of window overlap. Windows are assembled from
    the panes once those are finalized. A row is late once its earliest window has closed.
    """
    first_window = windows.first("ts").alias("first_window")
    last_window = windows.last("ts").alias("last_window")
    late_cutoff = shift_timestamp(windows.end(windows.first("ts")), -MICROSECOND)

    def count_by_pane(df: DataFrame) -> DataFrame:
        panes = df.groupBy(*keys, first_window, last_window).agg(
            count("*").alias("copies")
        )
        return panes.withColumn(
            "ts", shift_timestamp(windows.end(col("first_window")), -MICROSECOND)
        )

    def emit_closed_windows(batch: FinalizedBatch, batch_id: int) -> None:
        closed_window_bounds = {
            "first_window": greatest("first_window", windows.first(batch.start)),
            "last_window": least("last_window", windows.first(batch.end) - 1),
        }
        spans = batch.rows.withColumns(closed_window_bounds).withColumnRenamed(
            "copies", "count"
        )
        handler(split_spans_by_block(spans.drop("ts"), windows.per_block()), batch_id)

    watermark_filter = WatermarkFilter(
        job,
        feed,
        stream,
        delay,
        wanted=wanted,
        last_chance=late_cutoff,
        prepare=count_by_pane,
    )
    open_gate(watermark_filter)
    foreach_finalized_batch(
        job, [watermark_filter], windows.length, emit_closed_windows
    )


def make_count_handler(
    output: BatchLog, windows: SlidingWindows, columns: Mapping[str, Column]
) -> BatchHandler:
    """Return a span handler that appends each window's ``count`` per key, plus ``columns``."""

    def write_counts(spans: DataFrame, batch_id: int) -> None:
        keys = spans.drop("block", "first_window", "last_window", "count").columns
        output.append(
            explode_windows(merge_spans_into_runs(spans, keys), windows).withColumns(
                columns
            ),
            batch_id,
        )

    return write_counts
