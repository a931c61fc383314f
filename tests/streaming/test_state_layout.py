"""Tests for the size and partitioning of streaming state in Spark's state store."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.streaming.site import make_log_line, view
from tests.support import ts_at, collect_rows
from tillstream.sources.feeds import ACCESS_LOG, ORDER_EVENTS, RECEIPTS, USER_BEHAVIOR
from tillstream.streaming.job import RunMode
from tillstream.streaming.payments import run_payment_interval_join
from tillstream.streaming.traffic import run_unique_visitors_bitmap
from tillstream.streaming.trending import run_hot_urls


def test_replayed_views_do_not_grow_bitmap_state(spark, site):
    for _ in range(3):
        site.deliver(USER_BEHAVIOR, [view(0, user) for user in range(5)])
    run_unique_visitors_bitmap(site.job(files_per_batch=1), site.source(USER_BEHAVIOR))
    checkpoint = f"{site.root}/checkpoint/queries/visitors"
    state_sizes = [
        spark.read.load(checkpoint, "statestore", operatorId=n).count() for n in (0, 1)
    ]
    assert sorted(state_sizes) == [1, 5] and site.output("visitors").count() == 1


def test_sliding_windows_store_one_state_row_per_pane(site, streams_run):
    site.deliver(ACCESS_LOG, [make_log_line(seconds, "/") for seconds in range(20)])
    assert (
        run_hot_urls(site.job(RunMode.FINISH), site.source(ACCESS_LOG)).count() == 123
    )
    first_batch = streams_run[-1].recentProgress[0]
    num_panes, num_markers = 4, 1
    assert first_batch.stateOperators[0].numRowsUpdated == num_panes + num_markers


def test_skewed_join_key_is_spread_across_state_partitions(spark, site):
    site.deliver(
        ORDER_EVENTS,
        [(n, "pay", "busy" if n % 3 else str(n), ts_at(0)) for n in range(300)],
    )
    site.deliver(RECEIPTS, [("busy", "card", ts_at(seconds)) for seconds in (-5, 5, 6)])
    sources = site.source(ORDER_EVENTS), site.source(RECEIPTS)
    joined_df = run_payment_interval_join(site.job(), *sources)
    assert joined_df.count() == joined_df.distinct().count() == 2 * 200

    state_df = spark.read.load(
        f"{site.root}/checkpoint/queries/pairs", "statestore", joinSide="right"
    )
    hot_key_df = (
        state_df.filter("value.tx_id = 'busy'").groupBy("partition_id", "key").count()
    )
    num_partitions, max_rows_per_key = collect_rows(
        hot_key_df.agg(count_distinct("partition_id"), F.max("count"))
    )[0]
    assert num_partitions > 1 and max_rows_per_key < 200 / 3
