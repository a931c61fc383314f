"""Group events into fixed-length periods, each anchored at its first event."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from tillstream.functions.times import micros
from tillstream.operators.ordered import fold_preceding


def with_period_start(
    events: DataFrame, keys: Sequence[str], length: timedelta
) -> DataFrame:
    """Add ``period_start``. ``number`` must be a per-key sequence number in event-time order.

    An event outside any period starts a new one that ends ``length`` later, inclusive. Unlike a
    session window, a period is never extended, so each start depends on all previous starts.

    To parallelize this sequential dependency, each segment of events is summarized as a short list
    of transitions: if ``first`` is the segment's first event to start a period, ``last`` is the last
    to do so. A period started before the segment overlaps it by at most ``length``, which bounds
    the size of the list.
    """
    reach = micros(length)
    event_time = unix_micros("ts")
    transition = struct(event_time.alias("first"), event_time.alias("last"))
    with_steps = events.withColumn("step", array(transition))
    folded = fold_preceding(with_steps, keys, partial(_merge_segments, reach))
    previous_start = get("earlier", 0)["last"]
    period_start = when(event_time <= previous_start + reach, previous_start).otherwise(
        event_time
    )
    return folded.select(
        *events.columns, timestamp_micros(period_start).alias("period_start")
    )


def _merge_segments(reach: int, earlier: Column, later: Column) -> Column:
    def extend_transition(transition: Column) -> Column:
        after_period = F.filter(
            later, lambda entry: entry["first"] > transition["last"] + reach
        )
        return transition.withField(
            "last", coalesce(get(after_period, 0)["last"], transition["last"])
        )

    max_overlap_time = get(earlier, 0)["first"] + reach
    last_candidate_time = try_element_at(earlier, lit(-1))["first"]

    def can_start_first_period(transition: Column, index: Column) -> Column:
        previous_time = coalesce(get(later, index - 1)["first"], last_candidate_time)
        return (previous_time <= max_overlap_time) & (
            previous_time < transition["first"]
        )

    return concat(
        transform(earlier, extend_transition), F.filter(later, can_start_first_period)
    )
