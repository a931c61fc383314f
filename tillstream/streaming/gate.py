"""Compute a feed's watermark and filter out late rows ahead of a job's stateful operators.

Spark's built-in watermark sees only rows that pass a job's filters, can be advanced by a single bad
timestamp, and drops late rows silently. ``WatermarkFilter`` instead inspects every row, writes late
rows to the output ``late/<feed>``, and forwards the rest together with the watermark. A job's
results are therefore exactly those of its input minus the late rows.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from tillstream.functions.times import MILLISECOND, SECOND, from_micros, micros
from tillstream.operators.rows import get_schema_ddl, union_all
from tillstream.sources.batch_log import create_empty_df
from tillstream.sources.feeds import Feed
from tillstream.streaming.carried import CarryOverValue
from tillstream.streaming.job import END_OF_TIME, StreamJob

# Out-of-order tolerance for feeds that are expected to arrive in event-time order.
DEFAULT_WATERMARK_DELAY = 10 * SECOND

# Future-dated outliers tolerated per batch: the larger of this row count and this fraction,
# capped at half the batch.
_FAST_ROWS, _FAST_SHARE = 50, 0.01


class _WatermarkState(NamedTuple):
    """The last batch's max timestamp, trusted event time and watermark, in epoch microseconds."""

    latest: int = 0
    clock: int = 0
    watermark: int | None = None


class WatermarkFilter:
    """Forwards rows matching ``wanted`` unless the watermark has passed their ``last_chance``.

    ``last_chance`` is the lateness cutoff and defaults to the row's ``ts``. ``prepare`` transforms
    on-time rows for the stateful operator and must return a ``ts`` column. Its input also includes
    ``batch_id``, ``watermark`` (before the batch) and ``next_watermark`` (after the batch).
    """

    def __init__(
        self,
        job: StreamJob,
        feed: Feed,
        stream: DataFrame,
        delay: timedelta,
        *,
        wanted: Column | None = None,
        last_chance: Column | None = None,
        prepare: Callable[[DataFrame], DataFrame],
    ):
        self._job = job
        self._feed = feed
        self._stream = stream
        self._delay = delay
        is_data_row = col("ts") < from_micros(END_OF_TIME)
        self._wanted = is_data_row if wanted is None else is_data_row & wanted
        self._last_chance = col("ts") if last_chance is None else last_chance
        self._prepare = prepare

        empty_df = _with_batch_metadata(
            create_empty_df(job.spark, stream.schema),
            0,
            _WatermarkState(),
            _WatermarkState(),
        )
        self._passed = job.state(
            f"{feed}_passed", f"{get_schema_ddl(prepare(empty_df))}, mark timestamp"
        )
        self._late = job.output(
            f"late/{feed}", f"{get_schema_ddl(stream)}, watermark timestamp"
        )
        self._progress = CarryOverValue(job, f"{feed}_progress")

    def opened(self) -> Self:
        """Register the query that runs the feed's stream through this filter."""
        self._job.each_batch(
            f"{self._feed}_gate", self._job.with_end(self._stream), self.take
        )
        return self

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Split a batch into on-time and late rows. Emit a ``mark`` if the watermark advances."""
        old_state = _WatermarkState(*self._progress.before(batch_id) or ())
        is_late = coalesce(
            self._last_chance < from_micros(old_state.watermark), lit(False)
        )
        # The first batch may hold a feed's full history, which is cheaper to re-read than to cache.
        if old_state.watermark is not None:
            batch_df.persist()
        try:
            max_micros, row_count, late_count = batch_df.agg(
                F.max(unix_micros("ts")), count("ts"), count_if(self._wanted & is_late)
            ).first()
            new_state = (
                self._advanced(old_state, batch_df, max_micros, row_count)
                if row_count
                else old_state
            )
            self._progress.record(batch_id, new_state)

            filtered_df = _with_batch_metadata(
                batch_df.filter(self._wanted), batch_id, old_state, new_state
            )
            if late_count or not batch_id:
                self._late.append(filtered_df.filter(is_late), batch_id)
            markers_df = self._job.spark.range(
                0, int(new_state.watermark != old_state.watermark), 1, 1
            )
            markers_df = markers_df.select(
                from_micros(new_state.watermark).alias("mark")
            )
            self._passed.append(
                union_all([self._prepare(filtered_df.filter(~is_late)), markers_df]),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    def with_marks(self) -> DataFrame:
        """Stream the on-time rows, watermarked on ``ts``, plus a marker row per watermark advance.

        Marker rows have ``is_mark`` set. Queries registered after this call run after the filter's.
        """
        stream = self._job.consume(self._passed).withWatermark("mark", "0 seconds")
        # Spark identifies the event-time column by the metadata that ``withWatermark`` adds.
        ts = coalesce("mark", "ts").alias("ts", metadata=stream.schema["mark"].metadata)
        is_marker = col("mark").isNotNull().alias("is_mark")
        return stream.select(*stream.drop("ts", "mark").columns, ts, is_marker)

    def watermarked(self) -> DataFrame:
        """Return the stream from :meth:`with_marks` without its marker rows."""
        stream = self.with_marks()
        payload_columns = stream.drop("ts", "is_mark").columns
        # Avoid a plain filter: the optimizer would push it, and all later ones, below the watermark.
        events_df = stream.select(
            inline(when(~col("is_mark"), array(struct(*payload_columns, "ts"))))
        )
        return events_df.withMetadata("ts", stream.schema["ts"].metadata)

    def _advanced(
        self,
        state: _WatermarkState,
        batch_df: DataFrame,
        max_micros: int,
        row_count: int,
    ) -> _WatermarkState:
        max_lead = micros(self._job.max_lead)
        event_time = max(state.clock, max_micros)
        if state.clock + max_lead < max_micros < END_OF_TIME:
            event_time = max(
                state.clock,
                _max_plausible_event_time(batch_df, row_count, state.latest, max_lead),
            )

        step = micros(self._job.publish_every or MILLISECOND)
        watermark = (
            (event_time - micros(self._delay)) // step * step
            if event_time < END_OF_TIME
            else event_time
        )
        # Spark's watermark starts at the epoch, so pre-epoch rows all become due one second after it.
        if watermark < (state.watermark or micros(SECOND)):
            watermark = state.watermark
        return _WatermarkState(max_micros, event_time, watermark)


def make_column_selector(*columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``prepare`` function for :class:`WatermarkFilter` that selects these columns."""
    return lambda df: df.select(*columns)


def _max_plausible_event_time(
    batch_df: DataFrame, row_count: int, previous_max: int, max_lead: int
) -> int:
    """Return the latest event time at most ``max_lead`` past a percentile that excludes outliers.

    The previous batch's maximum, ``previous_max``, counts as one row, so a jump by a single row is
    accepted only once another row confirms it.
    """
    times_df = batch_df.select(unix_micros("ts").alias("time"))
    times_df = times_df.union(
        batch_df.sparkSession.range(previous_max, previous_max + 1, numPartitions=1)
    )
    outlier_fraction = max(min(_FAST_ROWS / (row_count + 1), 0.5), _FAST_SHARE)
    percentile_time = times_df.agg(
        percentile_approx("time", 1 - outlier_fraction)
    ).first()[0]
    return (
        times_df.filter(col("time") <= percentile_time + max_lead)
        .agg(F.max("time"))
        .first()[0]
    )


def _with_batch_metadata(
    df: DataFrame, batch_id: int, old_state: _WatermarkState, new_state: _WatermarkState
) -> DataFrame:
    return df.withColumns(
        {
            "batch_id": lit(batch_id).cast("bigint"),
            "watermark": from_micros(old_state.watermark),
            "next_watermark": from_micros(new_state.watermark),
        }
    )
