"""Boundary cases for each business rule, with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, ts_at, make_feed_df, make_df, collect_rows
from tillstream.functions.slots import visitor_slot
from tillstream.plans import ads, logins, orders, payments, shoppers, visitors
from tillstream.plans.leaderboards import ITEM_LEADERBOARD
from tillstream.sources.feeds import (
    AD_CLICKS,
    LOGINS,
    ORDER_EVENTS,
    RECEIPTS,
    USER_BEHAVIOR,
)


def behavior(spark, *rows):
    """Build a user behavior DataFrame from (user, item, action, seconds) tuples."""
    feed_rows = [
        (user, item, 1, action, ts_at(seconds)) for user, item, action, seconds in rows
    ]
    return make_feed_df(spark, USER_BEHAVIOR, feed_rows)


def attempts(spark, *rows):
    """Build one user's logins DataFrame from (outcome, seconds) tuples in arrival order."""
    return make_feed_df(
        spark, LOGINS, [(1, "", outcome, ts_at(seconds)) for outcome, seconds in rows]
    )


def test_ranking_breaks_ties_by_lowest_id_and_window_end_is_exclusive(spark):
    views_df = behavior(
        spark, *[(1, item, "pv", 0) for item in (4, 3, 2, 1)], (1, 9, "pv", 3600)
    )
    ranking_df = ITEM_LEADERBOARD.rank(views_df).filter(
        col("window_end").between(ts_at(3600), ts_at(3900))
    )
    expected = [(ts_at(3600), rank, rank, 1) for rank in (1, 2, 3)] + [
        (ts_at(3900), 1, 9, 1)
    ]
    assert_same_rows(ranking_df, expected)


def test_visitor_slot_matches_known_values(spark):
    ids_df = make_df(spark, "id bigint", [(0,), (543462,), (2**63 - 1,)])
    assert_same_rows(
        ids_df.select(visitor_slot(col("id"))), [(48,), (398203944,), (206843804,)]
    )


def test_small_bitmap_undercounts_visitors(spark):
    views_df = behavior(spark, *[(user, 1, "pv", 0) for user in range(1000)])
    bitmaps_df = visitors.build_bitmaps(views_df, slots=64)
    assert_same_rows(visitors.count_bitmap_visitors(bitmaps_df), [(ts_at(3600), 64)])


def test_returning_visitor_does_not_increase_running_count(spark):
    views_df = behavior(spark, (1, 1, "pv", 0), (1, 1, "pv", 1), (2, 1, "pv", 2))
    counts_df = visitors.count_running_visitors(views_df).select(
        "seq", "visitors_so_far"
    )
    assert_same_rows(counts_df, [(0, 1), (1, 1), (2, 2)])


@pytest.mark.parametrize(
    ("rows", "by_arrival", "by_event_time"),
    [
        ([("fail", 0), ("fail", 1), ("fail", 2)], 2, 2),
        ([("fail", 0), ("fail", 2)], 0, 0),
        ([("fail", 0), (None, 0), ("fail", 0)], 0, 0),
        ([("fail", 10), ("success", 5), ("fail", 11)], 0, 1),
        ([("fail", 10), ("fail", 6)], 1, 0),
    ],
)
def test_consecutive_failures_by_arrival_and_event_time(
    spark, rows, by_arrival, by_event_time
):
    assert (
        logins.find_consecutive_failures(attempts(spark, *rows), order=["seq"]).count()
        == by_arrival
    )
    assert (
        logins.find_consecutive_failures(attempts(spark, *rows)).count()
        == by_event_time
    )


def test_burst_period_has_fixed_length_and_is_cancelled_by_success(spark):
    rows = [("fail", seconds) for seconds in (0, 1, 2, 3, 4)] + [("success", 5)]
    bursts_df = logins.find_failure_bursts(
        logins.assign_failure_periods(attempts(spark, *rows))
    )
    assert_same_rows(bursts_df, [(1, ts_at(0), ts_at(2), 3)])


def test_payment_at_deadline_is_late(spark):
    rows = [(order, "create", "", ts_at(0)) for order in (0, 899, 900, -1, 5000)]
    rows += [(order, "pay", "t", ts_at(order)) for order in (0, 899, 900, -1, 6000)]
    events_df = make_feed_df(spark, ORDER_EVENTS, rows)

    statuses = dict(
        collect_rows(orders.match_creates_to_payments(events_df), "order_id", "status")
    )
    assert statuses == {
        0: "paid",
        899: "paid",
        900: "timeout",
        -1: "timeout",
        5000: "timeout",
    }
    classified_df = orders.classify_orders(orders.summarize_orders(events_df))
    assert dict(collect_rows(classified_df, "order_id", "status")) == {
        **dict.fromkeys([0, 899, -1], "paid"),
        900: "paid_late",
        5000: "unpaid",
        6000: "missing_create",
    }


def test_quota_allows_100_clicks_and_warns_once(spark):
    rows = [
        (count, 1, "", "", ts_at(n)) for count in (100, 101, 102) for n in range(count)
    ]
    numbered_df = ads.number_clicks(
        make_feed_df(spark, AD_CLICKS, [*rows, (102, 1, "", "", ts_at(86400))])
    )
    allowed_df = ads.filter_within_quota(numbered_df).groupBy("user_id").count()
    assert_same_rows(allowed_df, [(100, 100), (101, 100), (102, 101)])
    warnings_df = ads.build_quota_warnings(numbered_df).select("user_id", "alert_ts")
    assert_same_rows(warnings_df, [(101, ts_at(100)), (102, ts_at(100))])


def test_quota_day_uses_configured_time_zone(spark):
    rows = [(1, 1, "", "", ts_at(16 * 3600 + seconds)) for seconds in (-1, 0)]
    numbered_df = ads.number_clicks(
        make_feed_df(spark, AD_CLICKS, rows), zone="Asia/Shanghai"
    )
    expected = [(date(2024, 3, 9), 1), (date(2024, 3, 10), 1)]
    assert_same_rows(numbered_df.select("click_day", "click_number"), expected)


def test_receipts_match_within_five_seconds_of_payment(spark):
    events = [(1, "pay", tx_id, ts_at(0)) for tx_id in ("t", "", " ", None)]
    receipts = [("t", "card", ts_at(seconds)) for seconds in (-6, -5, 5, 6)] + [
        (" ", "card", ts_at(0))
    ]
    outputs = payments.reconcile(
        payments.to_payments(make_feed_df(spark, ORDER_EVENTS, events)),
        payments.to_receipts(make_feed_df(spark, RECEIPTS, receipts)),
    )
    assert_same_rows(
        outputs["matched"].select("receipt_ts"), [(ts_at(-5),), (ts_at(5),)]
    )
    unmatched_df = outputs["unmatchedReceipts"].select("receipt_ts")
    assert_same_rows(unmatched_df, [(ts_at(-6),), (ts_at(0),), (ts_at(6),)])
    assert outputs["unmatchedPays"].count() == 0


def test_gap_of_exactly_thirty_minutes_keeps_session_open(spark):
    sessions_df = shoppers.cut_sessions(
        behavior(spark, *[(1, 1, "pv", s) for s in (0, 1800, 3601)])
    )
    expected = [(ts_at(0), ts_at(1800)), (ts_at(3601), ts_at(3601))]
    assert_same_rows(sessions_df.select("first_ts", "last_ts"), expected)
