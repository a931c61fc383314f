"""Quarantine records with large clock skew before they reach jobs that rely on event time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, when

from tillstream.functions.fields import all_not_null
from tillstream.functions.times import DAY, shift_timestamp
from tillstream.operators.event_time import compute_local_medians
from tillstream.operators.joins import materialize_and_broadcast_if_small
from tillstream.operators.ordered import ordered_scan, sum_before
from tillstream.operators.rows import union_all
from tillstream.sources import storage
from tillstream.sources.batch_log import BatchLog
from tillstream.sources.feeds import (
    AD_CLICKS,
    LOGINS,
    ORDER_EVENTS,
    USER_BEHAVIOR,
    Feed,
)
from tillstream.streaming.carried import CarryOverRows
from tillstream.streaming.inputs import stream_feed
from tillstream.streaming.job import Source, StreamJob

NEIGHBOUR_COUNT = 50


def run_quarantine_bad_clocks(
    job: StreamJob,
    source: Source,
    *,
    feed: Feed,
    neighbours: int = NEIGHBOUR_COUNT,
    max_ahead: timedelta = DAY,
    max_behind: timedelta = DAY,
) -> DataFrame:
    """Split a feed into ``clean/<feed>``, for downstream jobs, and ``quarantine/<feed>``.

    A row's ``feed_ts`` is the median timestamp of the row and the ``neighbours`` rows on each side
    of it in arrival order. The row is buffered until those have arrived. It is flagged ``fast`` if
    more than ``max_ahead`` after that median, or ``slow`` if more than ``max_behind`` before it.
    """
    quarantine = _validate_timestamps(
        job, source, feed, neighbours, max_ahead, max_behind
    )
    job.run(feed=feed.name, neighbours=neighbours)
    return quarantine.read()


def quarantine_bad_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of four feeds whose timestamps are over a day from the local median."""
    job = StreamJob.replay(spark, "quarantine_bad_clocks")
    quarantines = {
        feed.name: _validate_timestamps(
            job, feed.path(data_dir), feed, NEIGHBOUR_COUNT, DAY, DAY
        )
        for feed in (USER_BEHAVIOR, LOGINS, AD_CLICKS, ORDER_EVENTS)
    }
    job.run()
    return union_all(
        quarantine.read().select(
            lit(name).alias("feed"), "seq", "ts", "feed_ts", "verdict"
        )
        for name, quarantine in quarantines.items()
    )


def _validate_timestamps(
    job: StreamJob,
    source: Source,
    feed: Feed,
    neighbours: int,
    max_ahead: timedelta,
    max_behind: timedelta,
) -> BatchLog:
    clean = job.output(f"clean/{feed}", feed.schema)
    quarantine_schema = f"{feed.schema}, feed_ts timestamp, verdict string"
    quarantine = job.output(f"quarantine/{feed}", quarantine_schema)
    # Buffer the trailing rows still waiting for neighbours, plus the neighbours that precede them.
    tail = CarryOverRows(
        job, f"{feed}_tail", f"{feed.schema}, number bigint, is_judged boolean"
    )
    row_number = col("number")
    skew_label = when(col("ts") > shift_timestamp("feed_ts", max_ahead), "fast").when(
        col("ts") < shift_timestamp("feed_ts", -max_behind), "slow"
    )

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.withColumns({"is_new": lit(1), "place": col("seq")})
        buffered_df = tail.before(batch_id).withColumnRenamed("number", "place")
        combined_df = union_all([new_df, buffered_df.withColumn("is_new", lit(0))])
        row_count, has_ended = combined_df.agg(
            count("seq"), bool_or(~all_not_null("seq"))
        ).first()
        sort_keys = ["is_new", "place"]
        numbered_df = ordered_scan(
            combined_df.filter(all_not_null("seq")),
            [],
            sort_keys,
            number=sum_before(lit(1)),
        )
        numbered_df = numbered_df.drop(*sort_keys)
        # Parquet is much smaller than a checkpoint, and column pruning can read just the timestamps.
        with storage.scratch_folder(job.spark, job.checkpoint_dir) as temp_dir:
            numbered_df.write.parquet(f"{temp_dir}/numbered", compression="zstd")
            staged_df = batch_df.sparkSession.read.schema(numbered_df.schema).parquet(
                f"{temp_dir}/numbered"
            )
            route_rows(staged_df, row_count, has_ended, batch_id)

    def route_rows(
        numbered_df: DataFrame, row_count: int, has_ended: bool, batch_id: int
    ) -> None:
        is_ready = row_number < (row_count if has_ended else row_count - neighbours)
        medians_df = compute_local_medians(
            numbered_df, neighbours, min(max_ahead, max_behind)
        )
        outliers_df = materialize_and_broadcast_if_small(
            medians_df.withColumn("verdict", skew_label).dropna().drop("ts")
        )
        ready_df = numbered_df.filter(is_ready & ~col("is_judged").eqNullSafe(True))
        clean.append(ready_df.join(outliers_df, "number", "left_anti"), batch_id)
        quarantine.append(ready_df.join(outliers_df, "number"), batch_id)
        tail_df = numbered_df.filter(row_number >= row_count - 2 * neighbours)
        tail.record(batch_id, tail_df.withColumn("is_judged", is_ready))

    events_df = stream_feed(job, feed, source, ["ts", "seq"])
    job.each_batch(f"{feed}_clocks", job.with_end(events_df), validate_batch)
    return quarantine
