import random

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.support import assert_same_rows, ts_at, make_df
from tillstream.functions.times import SECOND
from tillstream.operators.bursts import with_period_start
from tillstream.operators.ranking import top_n_per_group
from tillstream.operators.rows import to_key_value, repeat_rows, split_by


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(spark, n):
    df = spark.range(3000).withColumn("key", col("id") < 2)
    expected = [(1, True, 1), (0, True, 2)]
    expected += [(3000 - rank, False, rank) for rank in range(1, n + 1)]
    assert_same_rows(top_n_per_group(df, ["key"], [desc("id")], n), expected)


def test_repeat_rows_assigns_index_to_each_copy(spark):
    counts = [("one", 1), ("full piece", 4096), ("many", 10_000)]
    repeated_df = repeat_rows(make_df(spark, "name string, n bigint", counts), "n")
    assert_same_rows(
        repeated_df, [(name, index) for name, n in counts for index in range(n)]
    )


def test_split_by_routes_rows_by_label(spark):
    df = make_df(spark, "label string", [("a",), ("b",), ("a",), ("other",), (None,)])
    splits = split_by(df, col("label"), ["a", "b", "c"])
    assert {label: split_df.count() for label, split_df in splits.items()} == {
        "a": 2,
        "b": 1,
        "c": 0,
    }


def test_to_key_value_supports_composite_key(spark):
    df = make_df(
        spark,
        "channel string, behavior string, ts timestamp",
        [("x", "Click", ts_at(0))],
    )
    key_value_df = to_key_value(df, ["channel", "behavior"], lit(1))
    assert_same_rows(
        key_value_df.select("key.*", "value", "ts"), [("x", "Click", 1, ts_at(0))]
    )


@pytest.mark.parametrize("gaps", [[1], [0, 0, 1, 2], [0, 0.25, 0.5, 2, 2.000001, 5]])
def test_with_period_start_matches_sequential_assignment(spark, gaps):
    rng = random.Random(4)
    rows, expected = [], []
    for key, count in enumerate([1, 40, 1500]):
        ts = period_start = ts_at(0)
        for number in range(count):
            period_start = period_start if ts <= period_start + 2 * SECOND else ts
            rows.append((key, number, ts))
            expected.append((key, number, ts, period_start))
            ts += rng.choice(gaps) * SECOND
    events = make_df(spark, "key int, number bigint, ts timestamp", rows)
    assert_same_rows(with_period_start(events, ["key"], 2 * SECOND), expected)
