"""Streaming sessionization and abandoned cart reminders."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.functions.times import MICROSECOND, shift_timestamp
from tillstream.plans.shoppers import (
    CART_TIMEOUT,
    SESSION_GAP,
    cut_sessions,
    find_abandoned_carts,
)
from tillstream.plans.traffic import BUY, CART, has_behavior
from tillstream.sources.feeds import USER_BEHAVIOR
from tillstream.streaming.gate import (
    DEFAULT_WATERMARK_DELAY,
    WatermarkFilter,
    make_column_selector,
)
from tillstream.streaming.inputs import stream_feed
from tillstream.streaming.job import Source, StreamJob
from tillstream.streaming.settled import FinalizedBatch, foreach_finalized_batch

_REMINDER_SCHEMA = (
    "user_id bigint, item_id bigint, cart_ts timestamp, remind_ts timestamp"
)


def run_user_sessions(
    job: StreamJob,
    source: Source,
    *,
    gap: timedelta = SESSION_GAP,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write each session to ``sessions`` once the user has been inactive for ``gap``."""
    events = stream_feed(job, USER_BEHAVIOR, source, ["user_id", "ts"])
    # A row exactly at the watermark counts as late, since its session may have just closed.
    late_cutoff = shift_timestamp("ts", -MICROSECOND)
    select_columns = make_column_selector("user_id", "behavior", "ts")
    watermark_filter = WatermarkFilter(
        job,
        USER_BEHAVIOR,
        events,
        delay,
        last_chance=late_cutoff,
        prepare=select_columns,
    )
    sessions = job.append(
        "sessions", cut_sessions(watermark_filter.opened().watermarked(), gap)
    )
    job.run(gap=gap)
    return sessions.read()


def run_abandoned_carts(
    job: StreamJob,
    source: Source,
    *,
    timeout: timedelta = CART_TIMEOUT,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Write to ``reminders`` each item added to a cart and not bought within ``timeout``."""
    columns = ["user_id", "item_id", "behavior", "ts"]
    events = stream_feed(job, USER_BEHAVIOR, source, columns)
    watermark_filter = WatermarkFilter(
        job,
        USER_BEHAVIOR,
        events,
        delay,
        wanted=has_behavior(CART, BUY),
        prepare=make_column_selector(*columns),
    )
    reminders = job.output("reminders", _REMINDER_SCHEMA)

    def write_reminders(batch: FinalizedBatch, batch_id: int) -> None:
        abandoned_carts = find_abandoned_carts(batch.rows, timeout)
        reminders.append(
            abandoned_carts.filter(batch.holds(col("remind_ts"))), batch_id
        )

    foreach_finalized_batch(job, [watermark_filter.opened()], timeout, write_reminders)
    job.run(patience=timeout)
    return reminders.read()
