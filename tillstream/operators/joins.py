"""Lookup, interval and as-of joins that avoid a per-key Cartesian product."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillstream.functions.times import MICROSECOND, bucket, shift_timestamp
from tillstream.operators.ordered import following, ordered_scan, previous
from tillstream.operators.rows import union_all
from tillstream.session import checkpoint_dataframe

_MOST_BROADCAST_ROWS = 2**19


@dataclass(frozen=True)
class Interval:
    """The join condition ``left_ts + earliest <= right_ts <= left_ts + latest``."""

    left_ts: str
    right_ts: str
    earliest: timedelta
    latest: timedelta

    def __post_init__(self):
        if self.latest < self.earliest:
            raise ValueError("an interval cannot end before it starts")

    def mirrored(self) -> "Interval":
        """Return the equivalent condition with the left and right sides swapped."""
        return Interval(self.right_ts, self.left_ts, -self.latest, -self.earliest)

    def holds(self, right_ts: str) -> Column:
        start = shift_timestamp(self.left_ts, self.earliest)
        end = shift_timestamp(self.left_ts, self.latest)
        return col(right_ts).between(start, end)

    def left_bucket(self) -> Column:
        """Return the time bucket containing the interval's start. Buckets match its width."""
        return bucket(shift_timestamp(self.left_ts, self.earliest), self._width)

    def right_buckets(self) -> Column:
        """Return the two buckets in which an interval containing the right row can start."""
        right_bucket = bucket(self.right_ts, self._width)
        return array(right_bucket - 1, right_bucket)

    @property
    def _width(self) -> timedelta:
        return self.latest - self.earliest + MICROSECOND


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, allowing skewed keys to be split.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which an aggregation on the join keys does not. An extra, derived join key forces that shuffle.
    """
    key_hash = xxhash64(*keys)
    left = df.withColumn("_spread", key_hash)
    right = lookup_df.withColumn("_spread", key_hash)
    return left.join(right, ["_spread", *keys], how).drop("_spread")


def materialize_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has few rows.

    Without the hint, Spark detects a small computed table only after it has started shuffling the
    other side of the join.
    """
    df = checkpoint_dataframe(df)
    return broadcast(df) if df.count() <= _MOST_BROADCAST_ROWS else df


def interval_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], interval: Interval
) -> DataFrame:
    """Inner join batch or streaming rows with equal keys whose timestamps satisfy ``interval``.

    The time bucket is part of the join key, so only rows that are close in time are compared.
    """
    left = left.withColumn("_bucket", interval.left_bucket())
    right = right.withColumn("_bucket", explode(interval.right_buckets()))
    candidate_pairs = left.join(right, [*keys, "_bucket"])
    return candidate_pairs.filter(interval.holds(interval.right_ts)).drop("_bucket")


def flag_interval_match(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    interval: Interval,
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col`` to ``left``, indicating whether :func:`interval_join` would match the row.

    Matching pairs are never generated. An interval spans the end of one bucket and the start of the
    next, so it is enough to check the latest right timestamp in the first bucket and the earliest
    in the second.
    """
    right_ts = col(interval.right_ts)
    side = col("_side")
    buckets = posexplode(interval.right_buckets()).alias("_side", "_bucket")
    bucket_bounds = (
        right.select(*keys, right_ts, buckets)
        .groupBy(*keys, "_bucket")
        .agg(
            F.max(when(side == 1, right_ts)).alias("_last"),
            F.min(when(side == 0, right_ts)).alias("_next"),
        )
    )
    bucketed_df = left.withColumn("_bucket", interval.left_bucket())
    has_match = coalesce(interval.holds("_last") | interval.holds("_next"), lit(False))
    joined_df = lookup_join(bucketed_df, bucket_bounds, [*keys, "_bucket"], "left")
    return joined_df.select(*left.columns, has_match.alias(flag_col))


def interval_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], interval: Interval
) -> DataFrame:
    """Return the rows of ``left`` that :func:`interval_join` would not match."""
    flagged_df = flag_interval_match(left, right, keys, interval, "_found")
    return flagged_df.filter(~col("_found")).drop("_found")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Join each left row to its nearest right rows by ``ts``, added as nullable struct columns.

    ``before`` names the column for the latest right row at or before the left row's timestamp, and
    ``after`` the column for the earliest one after it. Ties between right rows are broken by
    ``seq``, if present. Both sides are unioned and scanned in order, so the lookup range is
    unbounded.
    """
    record = struct(*(name for name in right.columns if name not in keys)).alias(
        "_record"
    )
    tie_breaker = col("seq") if "seq" in right.columns else xxhash64(*right.columns)
    tagged_right = right.select(
        *keys, "ts", record, lit(0).alias("_side"), tie_breaker.alias("_tie")
    )
    tagged_left = left.withColumns({"_side": lit(1), "_tie": xxhash64(*left.columns)})
    directions = ((before, previous), (after, following))
    measures = {
        name: measure_fn(col("_record")) for name, measure_fn in directions if name
    }
    scanned_df = ordered_scan(
        union_all([tagged_left, tagged_right]),
        keys,
        ["ts", "_side", "_tie"],
        **measures,
    )
    return scanned_df.filter(col("_side") == 1).select(*left.columns, *measures)
