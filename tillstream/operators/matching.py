"""One-to-one FIFO matching of two feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillstream.functions.times import shift_timestamp
from tillstream.operators.joins import Interval
from tillstream.operators.ordered import fold_preceding, ordered_scan, sum_before
from tillstream.operators.rows import repeat_rows, union_all
from tillstream.session import checkpoint_dataframe

# Sort order for equal timestamps: interval starts, then right rows, then interval ends.
_OPENS, _OFFER, _CLOSES = range(3)


def match_one_to_one(
    left: DataFrame, right: DataFrame, key: str, left_id: str, interval: Interval
) -> DataFrame:
    """Full outer join ``left`` and ``right``, matching each row at most once.

    Left rows are ordered by timestamp and then by the unique ``left_id``. Each matches the earliest
    unmatched right row with the same key that satisfies ``interval``. Ties between right rows are
    broken by their other columns, nulls first. Keys must not be null.

    With a key's right rows indexed from 0, each left row can match an index in ``[low, high)``. The
    only state carried between left rows is the first free index, which each row updates to
    ``min(max(free, low) + 1, high)``. These steps compose into a step of the same form, so they can
    be folded in parallel and a hot key is never processed sequentially by a single task.
    """
    timeline = checkpoint_dataframe(
        _build_timeline(left, right, key, left_id, interval)
    )

    def value_at_marker(marker_type: int, value_col: str) -> Column:
        return F.max(when(col("_mark") == marker_type, col(value_col)))

    left_ranges = (
        timeline.filter(col("_mark") != _OFFER)
        .groupBy(*left.columns)
        .agg(
            value_at_marker(_OPENS, "_lefts").alias("number"),
            value_at_marker(_OPENS, "_rights").alias("low"),
            value_at_marker(_CLOSES, "_rights").alias("high"),
        )
        .withColumn(
            "step", _make_step(lit(1).cast("bigint"), col("low") + 1, col("high"))
        )
    )
    candidate_index = greatest(_apply_step(col("earlier"), lit(0)), "low")
    indexed_left = fold_preceding(
        checkpoint_dataframe(left_ranges), [key], _compose_steps
    ).select(
        *left.columns,
        when(candidate_index < col("high"), candidate_index).alias("_place")
    )

    right_counts = timeline.filter(col("_mark") == _OFFER).select(
        *right.columns, "_rights", "_copies"
    )
    indexed_right = repeat_rows(right_counts, "_copies").select(
        *right.columns, (col("_rights") + col("copy")).alias("_place")
    )
    # Salt unmatched left rows with negative indices to avoid skew in the join.
    unmatched_index = -1 - F.abs(F.hash(left_id).cast("bigint"))
    indexed_left = indexed_left.withColumn(
        "_place", coalesce("_place", unmatched_index)
    )
    return indexed_left.join(indexed_right, [key, "_place"], "full").drop("_place")


def _build_timeline(
    left: DataFrame, right: DataFrame, key: str, left_id: str, interval: Interval
) -> DataFrame:
    """Union right rows with left interval endpoints and count each side's preceding rows."""

    def make_marker(timestamp: Column, marker_type: int) -> list[Column]:
        return [timestamp.alias("_time"), lit(marker_type).alias("_mark")]

    endpoints = array(
        struct(
            *make_marker(shift_timestamp(interval.left_ts, interval.earliest), _OPENS)
        ),
        struct(
            *make_marker(shift_timestamp(interval.left_ts, interval.latest), _CLOSES)
        ),
    )
    right_counts = right.groupBy(*right.columns).agg(count("*").alias("_copies"))
    right_counts = right_counts.select(
        "*", *make_marker(col(interval.right_ts), _OFFER)
    )
    tie_breakers = [
        name for name in right.columns if name not in (key, interval.right_ts)
    ]
    return ordered_scan(
        union_all([left.select("*", inline(endpoints)), right_counts]),
        [key],
        ["_time", "_mark", left_id, *tie_breakers],
        _lefts=sum_before((col("_mark") == _OPENS).cast("bigint")),
        _rights=sum_before(col("_copies")),
    )


def _make_step(shift: Column, floor: Column, ceiling: Column) -> Column:
    return struct(shift.alias("shift"), floor.alias("floor"), ceiling.alias("ceiling"))


def _apply_step(step: Column, free_index: Column) -> Column:
    return least(greatest(free_index + step["shift"], step["floor"]), step["ceiling"])


def _compose_steps(earlier: Column, later: Column) -> Column:
    shift = earlier["shift"] + later["shift"]
    return _make_step(
        shift,
        _apply_step(later, earlier["floor"]),
        _apply_step(later, earlier["ceiling"]),
    )
