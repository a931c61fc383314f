import random

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, ts_at, make_df
from tillstream.functions.times import SECOND
from tillstream.operators.joins import (
    Interval,
    as_of_join,
    flag_interval_match,
    interval_join,
    lookup_join,
)
from tillstream.operators.matching import match_one_to_one
from tillstream.session import settings_applied

LEFT_SCHEMA = "key string, id bigint, left_ts timestamp"
RIGHT_SCHEMA = "key string, right_ts timestamp, note string"


def make_join_inputs(seed, count=150, span=100):
    rng = random.Random(seed)

    def sample_key_and_ts():
        seconds = rng.randrange(-span, span) + rng.choice([0, 0, 0, 1e-6])
        return rng.choice(
            ["busy", "busy", "busy", "b", f"quiet {rng.randrange(9)}"]
        ), ts_at(seconds)

    left = [(key, id_, ts) for id_ in range(count) for key, ts in [sample_key_and_ts()]]
    right = [(*sample_key_and_ts(), rng.choice([None, "", "x"])) for _ in range(count)]
    return left, right + right[: count // 5]


def matches_join_condition(left, right, interval):
    return (
        left[0] == right[0]
        and interval.earliest <= right[1] - left[2] <= interval.latest
    )


@pytest.mark.parametrize(("earliest", "latest"), [(-5, 5), (0, 0), (2, 9), (-7, -3)])
def test_interval_joins_match_nested_loop_join(spark, earliest, latest):
    left, right = make_join_inputs(earliest)
    interval = Interval("left_ts", "right_ts", earliest * SECOND, latest * SECOND)
    input_dfs = make_df(spark, LEFT_SCHEMA, left), make_df(spark, RIGHT_SCHEMA, right)

    pairs = [
        (*l_row, *r_row[1:])
        for l_row in left
        for r_row in right
        if matches_join_condition(l_row, r_row, interval)
    ]
    assert_same_rows(interval_join(*input_dfs, ["key"], interval), pairs)
    flags = [
        (*l_row, any(matches_join_condition(l_row, r_row, interval) for r_row in right))
        for l_row in left
    ]
    assert_same_rows(flag_interval_match(*input_dfs, ["key"], interval, "found"), flags)


def test_interval_rejects_reversed_bounds():
    with pytest.raises(ValueError, match="before it starts"):
        Interval("a", "b", SECOND, -SECOND)


def test_as_of_join_finds_nearest_preceding_and_following_rows(spark):
    left, right = make_join_inputs(3, count=600)
    right = [(key, ts, seq) for seq, (key, ts, _) in enumerate(right)]
    joined_df = as_of_join(
        make_df(spark, "key string, id bigint, ts timestamp", left),
        make_df(spark, "key string, ts timestamp, seq bigint", right),
        ["key"],
        before="last",
        after="next",
    )
    null_row = (None, None, None)
    expected = [
        (
            id_,
            max(
                (row for row in right if row[0] == key and row[1] <= ts),
                default=null_row,
            )[2],
            min(
                (row for row in right if row[0] == key and row[1] > ts),
                default=null_row,
            )[2],
        )
        for key, id_, ts in left
    ]
    assert_same_rows(
        joined_df.select("id", col("last.seq").alias("last"), "next.seq"), expected
    )


@pytest.mark.parametrize(("count", "span"), [(20, 20), (300, 10), (2000, 900)])
def test_match_one_to_one_equals_sequential_greedy_matching(spark, count, span):
    left, right = make_join_inputs(count, count, span)
    interval = Interval("left_ts", "right_ts", -5 * SECOND, 5 * SECOND)

    unmatched = sorted(
        right, key=lambda row: (row[1], row[2] is not None, row[2] or "")
    )
    expected = []
    for l_row in sorted(left, key=lambda row: (row[2], row[1])):
        matched = next(
            (
                r_row
                for r_row in unmatched
                if matches_join_condition(l_row, r_row, interval)
            ),
            None,
        )
        if matched:
            unmatched.remove(matched)
        expected.append((*l_row, *(matched or (None, None, None))[1:]))
    expected += [(key, None, None, ts, note) for key, ts, note in unmatched]

    input_dfs = make_df(spark, LEFT_SCHEMA, left), make_df(spark, RIGHT_SCHEMA, right)
    assert_same_rows(match_one_to_one(*input_dfs, "key", "id", interval), expected)


def test_lookup_join_allows_aqe_skew_join_optimization(spark, capsys):
    skewed_df = spark.range(100_000).withColumn("key", col("id") * (col("id") % 2))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings_applied(spark, settings):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 100_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
