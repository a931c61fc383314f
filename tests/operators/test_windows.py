import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tests.support import assert_same_rows, ts_at, make_df, collect_rows
from tillstream.functions.times import SECOND
from tillstream.operators.rows import get_schema_ddl
from tillstream.operators.sliding import (
    SlidingWindows,
    count_sliding,
    explode_windows,
    count_event_spans,
    merge_spans_into_runs,
    top_n_per_window,
    sum_spans_with_distinct,
)
from tillstream.operators.tumbling import tumbling_aggregate
from tillstream.sources.feeds import EVENTS
from tillstream.streaming.job import RunMode, StreamJob
from tillstream.streaming.settled import make_count_handler, foreach_closed_window

SCHEMA = "key string, user bigint, ts timestamp"
EPOCH_OFFSET_SECONDS = -int(ts_at(0).timestamp())


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice("aaaabcdefg"),
            rng.choice([None, 1, 1, rng.randrange(20)]),
            ts_at(
                rng.choice([0, EPOCH_OFFSET_SECONDS])
                + rng.randrange(-150, 150)
                + rng.choice([0, 0, 0.25])
            ),
        )
        for _ in range(600)
    ]
    return make_df(spark, SCHEMA, rows)


def assign_native_windows(events, length, slide):
    window = F.window("ts", f"{length} seconds", f"{slide} seconds")
    return events.select(window, "key", "user").select("window.*", "key", "user")


@pytest.mark.parametrize(("length", "slide"), [(10, 10), (60, 5), (25, 10), (7, 3)])
def test_sliding_counts_match_native_spark_windows(events, length, slide):
    counts = count_sliding(
        events, SlidingWindows(length * SECOND, slide * SECOND), ["key"]
    )
    expected = (
        assign_native_windows(events, length, slide)
        .groupBy("start", "end", "key")
        .count()
    )
    assert_same_rows(
        counts.select("window_start", "window_end", "key", "count"), expected
    )


def test_windows_shorter_than_slide_exclude_events_in_gaps(spark):
    df = make_df(
        spark, SCHEMA, [("a", 1, ts_at(seconds)) for seconds in (0, 2, 3, 9, 10)]
    )
    counts = count_sliding(df, SlidingWindows(3 * SECOND, 10 * SECOND))
    assert_same_rows(
        counts.select("window_end", "count"), [(ts_at(3), 2), (ts_at(13), 1)]
    )


def test_sliding_windows_reject_zero_length():
    with pytest.raises(ValueError, match="positive"):
        SlidingWindows(0 * SECOND, SECOND)


@pytest.mark.parametrize("block", [None, 10 * SECOND, 30 * SECOND])
def test_sliding_distinct_counts_match_native_spark_windows(events, block):
    windows = SlidingWindows(25 * SECOND, 10 * SECOND)
    user_spans = count_event_spans(events, windows, ["key", "user"], block)
    spans = sum_spans_with_distinct(user_spans, ["key"], ["count"], "user", "n")
    counts = explode_windows(
        merge_spans_into_runs(spans, ["key"], ["count", "n"]), windows
    )
    grouped = assign_native_windows(events, 25, 10).groupBy("end", "key")
    expected = grouped.agg(count("*"), count_distinct("user"))
    assert_same_rows(counts.select("window_end", "key", "count", "n"), expected)


def test_top_n_per_window_matches_brute_force_ranking(events):
    windows = SlidingWindows(20 * SECOND, 5 * SECOND)
    runs = merge_spans_into_runs(count_event_spans(events, windows, ["key"]), ["key"])
    ranked_df = top_n_per_window(runs, windows, "key", 2).select(
        "window_end", "rank", "key", "count"
    )

    counts = defaultdict(Counter)
    for end, key in collect_rows(assign_native_windows(events, 20, 5), "end", "key"):
        counts[end][key] += 1
    expected = [
        (end, rank, *entry)
        for end, key_counts in counts.items()
        for rank, entry in enumerate(
            sorted(key_counts.items(), key=lambda e: (-e[1], e[0]))[:2], 1
        )
    ]
    assert_same_rows(ranked_df, expected)


def run_tumbling_aggregate(events):
    distinct_cols = {"users": col("user"), "keys": col("key")}
    return tumbling_aggregate(
        events, 30 * SECOND, sums={"ids": col("user")}, distinct=distinct_cols
    )


def test_tumbling_aggregate_with_multiple_distinct_counts(events):
    grouped = assign_native_windows(events, 30, 30).groupBy("start", "end")
    distinct_counts = count_distinct("user"), count_distinct("key")
    assert_same_rows(
        run_tumbling_aggregate(events),
        grouped.agg(count("*"), F.sum("user"), *distinct_counts),
    )


@pytest.fixture
def streamed(spark, events, tmp_path):
    events.write.parquet(f"{tmp_path}/in")
    job = StreamJob(spark, f"{tmp_path}/out", f"{tmp_path}/checkpoint", RunMode.FINISH)
    return job, job.table(f"{tmp_path}/in", SCHEMA)


def test_streaming_tumbling_windows_match_batch(events, streamed):
    job, stream = streamed
    output = job.append(
        "result",
        run_tumbling_aggregate(job.with_end(stream).withWatermark("ts", "1 second")),
    )
    job.run()
    assert_same_rows(output.read(), run_tumbling_aggregate(events))


@pytest.mark.parametrize("length", [25, 3])
def test_streaming_sliding_windows_match_batch(events, streamed, length):
    (job, stream), windows = streamed, SlidingWindows(length * SECOND, 10 * SECOND)
    expected = count_sliding(events, windows, ["key"])
    output = job.output("result", get_schema_ddl(expected))
    handler = make_count_handler(output, windows, {})
    foreach_closed_window(job, EVENTS, stream, windows, SECOND, handler, keys=["key"])
    job.run()
    assert_same_rows(output.read(), expected)
