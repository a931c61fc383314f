"""End-to-end query tests on small inputs, with hand-computed expected results."""

import pytest

from tests.support import assert_same_rows, ts_at, write_feed
from tillstream import catalog
from tillstream.sources import feeds

START_EPOCH_SECONDS = int(ts_at(0).timestamp())


@pytest.fixture
def run(spark, two_partitions, tmp_path):
    def run_query(name, **tables):
        for feed_name, rows in tables.items():
            write_feed(tmp_path, getattr(feeds, feed_name.upper()), rows)
        return catalog.discover_queries()[name](spark, str(tmp_path))

    return run_query


def make_log_line(seconds, url="/", ip="a"):
    return (f"{ip} - - {ts_at(seconds):%d/%m/%Y:%H:%M:%S} +0000 GET {url}",)


def test_request_is_late_at_60_seconds_and_dropped_at_120(run):
    log_lines = [
        line
        for seconds in (659, 660, 719, 720)
        for line in (make_log_line(seconds, "/x"), make_log_line(0))
    ]
    counts_df = run("late_tolerant_counts", access_log=log_lines).filter("url = '/'")
    assert_same_rows(
        counts_df.filter(counts_df["window_end"] == ts_at(600)),
        [(ts_at(600), "/", 1, 3, 1)],
    )


def test_flood_requires_more_than_thirty_requests_in_under_a_minute(run):
    log_lines = [make_log_line(0, ip=ip) for ip in "ab" for _ in range(30)]
    log_lines += [
        make_log_line(59, ip="a"),
        make_log_line(500, ip="a"),
        make_log_line(60, ip="b"),
    ]
    assert_same_rows(
        run("request_floods", access_log=log_lines), [("a", ts_at(0), 31, 32)]
    )


def test_takeover_requires_three_failures_within_a_minute_of_success(run):
    def make_attempts(user, *failure_times):
        failures = [(user, "x", "fail", ts_at(seconds)) for seconds in failure_times]
        return [*failures, (user, "x", "success", ts_at(100))]

    logins = (
        make_attempts(1, 0, 40, 50, 60)
        + make_attempts(2, 39, 50, 60)
        + make_attempts(3, 98, 99)
    )
    logins += [(4, "x", "success", ts_at(0)), *make_attempts(4, 97, 98, 99)]
    logins += [(5, "x", None, ts_at(98.5)), *make_attempts(5, 97, 98, 99)]
    alerts_df = run("account_takeover_alerts", logins=logins).select(
        "user_id", "fail_count", "new_ip"
    )
    assert_same_rows(alerts_df, [(1, 4, True), (4, 3, False)])


def test_settlement_requires_on_time_payment_and_matching_receipt(run):
    events = [(order, "create", "", ts_at(0)) for order in range(1, 6)]
    events += [
        (2, "pay", "b", ts_at(899)),
        (3, "pay", "c", ts_at(900)),
        (4, "pay", "d", ts_at(10)),
    ]
    events += [(5, "pay", " ", ts_at(10))]
    receipts = [
        (tx_id, "card", ts_at(seconds))
        for tx_id, seconds in zip("bcd ", [904, 895, 16, 10])
    ]
    settlement_df = run("order_settlement", order_events=events, receipts=receipts)
    expected = ["nothing_paid", "settled", "review", "no_receipt", "no_receipt"]
    assert_same_rows(
        settlement_df.select("order_id", "settlement"), list(enumerate(expected, 1))
    )


def test_late_request_revises_leaderboard_at_next_half_minute(run):
    log_lines = [
        make_log_line(0, "/b"),
        make_log_line(601, "/c"),
        make_log_line(0, "/a"),
    ]
    revisions_df = run("hot_urls_live_revisions", access_log=log_lines)
    assert_same_rows(
        revisions_df.filter(revisions_df["window_end"] == ts_at(600)).drop(
            "window_end"
        ),
        [
            (0, ts_at(600), 1, "/b", 1),
            (1, ts_at(630), 1, "/a", 1),
            (1, ts_at(630), 2, "/b", 1),
        ],
    )


def test_funnel_stages_must_be_in_order_or_simultaneous(run):
    stage_times_by_user = {
        1: [0, 0, 0],
        2: [1, 0, 2],
        3: [0, 2, 1],
        4: [0, None, 1],
        5: [None, 0, 1],
    }
    rows = [
        (user, 9, 3, action, ts_at(seconds))
        for user, stage_times in stage_times_by_user.items()
        for action, seconds in zip(["pv", "fav", "buy"], stage_times)
        if seconds is not None
    ]
    assert_same_rows(run("conversion_funnel", user_behavior=rows), [(3, 4, 2, 1, 0.25)])


def test_device_is_attributed_to_first_channel_and_cannot_skip_stages(run):
    events = [("u", "Click", "b", 0), ("u", "Click", "a", 0), ("u", "Download", "b", 0)]
    events += [("u", "Install", "b", 1), ("u", "Unistall", "b", 0)]
    events += [("v", "Click", "a", 0), ("v", "Install", "a", 1)]
    rows = [(*event, ts_at(seconds)) for *event, seconds in events]
    funnel_df = run("marketing_channel_funnel", marketing_events=rows)
    assert_same_rows(funnel_df, [("a", 2, 1, 1, 0, 0.5)])


def test_upsert_deduplicates_visitors_across_existing_and_new_rows(run):
    existing_rows = [(1, 1, 1, "pv", ts_at(seconds)) for seconds in (-1, 0)]
    lines = [
        f"1,1,1,pv,{START_EPOCH_SECONDS + 3599}",
        f"2,1,1,pv,{START_EPOCH_SECONDS + 3600}",
        f"x,1,1,pv,{START_EPOCH_SECONDS - 1}",
    ]
    landing_rows = [("user_behavior", "a.csv", line) for line in lines]
    assert_same_rows(
        run(
            "upsert_window_counts",
            user_behavior=existing_rows,
            landing_lines=landing_rows,
        ),
        [
            (ts_at(0), 1, 1, "unchanged"),
            (ts_at(3600), 2, 1, "updated"),
            (ts_at(7200), 1, 1, "inserted"),
        ],
    )


def test_upsert_updates_only_orders_with_new_payments(run):
    existing_rows = [(order, "create", "", ts_at(0)) for order in (1, 899, 900)]
    landing_rows = [
        ("order_events", "a.csv", f"{order},pay,t,{START_EPOCH_SECONDS + order}")
        for order in (899, 900, 7)
    ]
    orders_df = run(
        "upsert_order_status", order_events=existing_rows, landing_lines=landing_rows
    )
    assert_same_rows(
        orders_df.select("order_id", "previous_status", "status"),
        [
            (1, "unpaid", "unpaid"),
            (899, "unpaid", "paid"),
            (900, "unpaid", "paid_late"),
            (7, None, "missing_create"),
        ],
    )
