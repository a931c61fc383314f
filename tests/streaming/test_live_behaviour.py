"""Tests for output timing, late and invalid row handling, and job termination."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import pytest

from tests.streaming.site import make_log_line, view
from tests.support import assert_same_rows, ts_at, collect_rows
from tillstream.functions.times import HOUR, MINUTE, SECOND
from tillstream.sources.feeds import (
    ACCESS_LOG,
    AD_CLICKS,
    LOGINS,
    MARKETING_EVENTS,
    ORDER_EVENTS,
    RECEIPTS,
    USER_BEHAVIOR,
)
from tillstream.streaming.ads import run_ad_clicks_by_province
from tillstream.streaming.job import RunMode
from tillstream.streaming.lateness import run_event_time_bounded_disorder
from tillstream.streaming.marketing import run_marketing_total
from tillstream.streaming.orders import (
    run_order_payment_status,
    run_order_status_changes,
)
from tillstream.streaming.payments import (
    run_payment_interval_join,
    run_reconcile_payments,
)
from tillstream.streaming.traffic import (
    run_approx_unique_visitors,
    run_page_views,
    run_unique_visitors_bitmap,
)
from tillstream.streaming.trending import run_hot_items, run_hot_urls


def test_ranking_and_report_are_emitted_after_watermark_delay(site):
    site.deliver(USER_BEHAVIOR, [view(0, item=5), view(1, item=None), view(309)])
    assert run_hot_items(site.job(), site.source(USER_BEHAVIOR)).count() == 0

    site.deliver(USER_BEHAVIOR, [view(299, item=5), view(310)])
    assert_same_rows(
        run_hot_items(site.job(), site.source(USER_BEHAVIOR)), [(ts_at(300), 1, 5, 2)]
    )
    separator = "=" * 36
    expected_report = f"{separator}\n时间：2024-03-09 00:05:00.0\nNo1:  商品ID=5  浏览量=2\n{separator}\n\n"
    assert collect_rows(site.output("report"), "report") == [(expected_report,)]
    rejected_df = site.output("rejected/user_behavior")
    assert collect_rows(rejected_df, "ts", "reason") == [(ts_at(1), "missing_item_id")]


@pytest.mark.parametrize(("seconds_past_end", "counted"), [(90, 2), (130, 1)])
def test_late_request_is_counted_within_watermark_delay_plus_allowed_lateness(
    site, seconds_past_end, counted
):
    site.deliver(
        ACCESS_LOG, [make_log_line(0, "/a"), make_log_line(60 + seconds_past_end, "/b")]
    )
    site.deliver(ACCESS_LOG, [make_log_line(60 + seconds_past_end, "/b")])
    site.deliver(ACCESS_LOG, [make_log_line(1, "/a")])
    job = site.job(RunMode.FINISH, files_per_batch=1)
    ranking_df = run_hot_urls(job, site.source(ACCESS_LOG), window=MINUTE, slide=MINUTE)

    assert_same_rows(ranking_df.filter("url = '/a'"), [(ts_at(60), 1, "/a", counted)])
    expected_report = (
        f"时间:2024-03-09 00:01:00.0\nNo.1:URL=/a访问量:{counted}\n" + "=" * 38
    )
    assert (expected_report,) in collect_rows(site.output("report"), "report")


def test_rows_at_max_event_time_are_not_late(site):
    for _ in range(3):
        site.deliver(USER_BEHAVIOR, [view(3599)])
    job = site.job(RunMode.FINISH, files_per_batch=1)
    counts_df = run_page_views(job, site.source(USER_BEHAVIOR), delay=0 * SECOND)
    assert_same_rows(counts_df, [(ts_at(0), ts_at(3600), 3)])


def test_rows_behind_watermark_go_to_late_output(site):
    site.deliver(USER_BEHAVIOR, [view(0), view(2, user=2), view(7200)])
    run_approx_unique_visitors(site.job(), site.source(USER_BEHAVIOR))
    site.deliver(USER_BEHAVIOR, [view(1, user=3)])
    visitors_df = run_approx_unique_visitors(site.job(), site.source(USER_BEHAVIOR))

    assert_same_rows(visitors_df, [(ts_at(3600), 2, 2)])
    assert collect_rows(site.output("late/user_behavior"), "user_id", "watermark") == [
        (3, ts_at(7190))
    ]


def test_replayed_views_leave_the_bitmap_counts_unchanged(site):
    for _ in range(2):
        site.deliver(USER_BEHAVIOR, [view(0), view(1), view(2, user=2), view(3600)])
        visitors_df = run_unique_visitors_bitmap(site.job(), site.source(USER_BEHAVIOR))
        assert_same_rows(visitors_df, [(ts_at(3600), 2), (ts_at(7200), 1)])


def test_click_quota_persists_across_runs_and_warns_once(site):
    def run_job(mode):
        source = site.source(AD_CLICKS)
        return run_ad_clicks_by_province(
            site.job(mode), source, quota=2, window=HOUR, slide=HOUR
        )

    site.deliver(AD_CLICKS, [(1, 9, None, "", ts_at(0)), (1, 9, "north", "", ts_at(1))])
    run_job(RunMode.CATCH_UP)
    site.deliver(
        AD_CLICKS, [(1, 9, "north", "", ts_at(seconds)) for seconds in (86400, 5, 2)]
    )
    assert_same_rows(
        run_job(RunMode.FINISH), [(ts_at(3600), "north", 1), (ts_at(90000), "north", 1)]
    )
    warnings = collect_rows(
        site.output("blacklist"), "user_id", "ad_id", "alert_ts", "message"
    )
    assert warnings == [(1, 9, ts_at(5), "Click over 2 times today.")]


def test_late_payment_revises_order_status(site):
    site.deliver(
        ORDER_EVENTS, [(1, "create", "", ts_at(0)), (2, "create", "", ts_at(0))]
    )
    site.deliver(ORDER_EVENTS, [(3, "modify", "", ts_at(20_000))])
    site.deliver(
        ORDER_EVENTS, [(1, "pay", "a", ts_at(60)), (2, "pay", "b", ts_at(20_001))]
    )
    site.deliver(
        ORDER_EVENTS, [(1, "pay", "a", ts_at(60)), (4, "create", "", ts_at(20_002))]
    )
    changes_df = run_order_status_changes(
        site.job(files_per_batch=1), site.source(ORDER_EVENTS)
    )
    assert_same_rows(
        changes_df.select("order_id", "revision", "previous_status", "status"),
        [
            (1, 1, None, "unpaid"),
            (1, 2, "unpaid", "paid"),
            (2, 1, None, "unpaid"),
            (2, 2, "unpaid", "paid_late"),
        ],
    )


@pytest.mark.parametrize(
    ("files_per_batch", "runs_between"), [(3, False), (1, False), (1, True)]
)
def test_order_state_never_expires(site, files_per_batch, runs_between):
    input_batches = [
        [
            (1, "create", "", ts_at(0)),
            (3, "create", "", ts_at(0)),
            (3, "pay", "c", ts_at(5)),
        ],
        [(2, "modify", "", ts_at(400 * 86400 + seconds)) for seconds in range(3)],
        [(1, "pay", "a", ts_at(60)), (3, "pay", "c", ts_at(5))],
    ]
    for events in input_batches:
        site.deliver(ORDER_EVENTS, events)
        if runs_between:
            run_order_payment_status(site.job(), site.source(ORDER_EVENTS))
    job = site.job(RunMode.FINISH, files_per_batch=files_per_batch)
    status_df = run_order_payment_status(job, site.source(ORDER_EVENTS))
    assert_same_rows(status_df.select("order_id", "status"), [(1, "paid"), (3, "paid")])


def test_order_without_payment_times_out_at_deadline(site):
    def collect_changes_after(event_type, seconds):
        site.deliver(ORDER_EVENTS, [(1, event_type, "", ts_at(seconds))])
        return collect_rows(
            run_order_status_changes(site.job(), site.source(ORDER_EVENTS)), "status"
        )

    assert (
        collect_changes_after("create", 0) == collect_changes_after("modify", 909) == []
    )
    assert collect_changes_after("modify", 910) == [("unpaid",)]


def test_paid_and_unpaid_orders_go_to_separate_outputs(site):
    site.deliver(ORDER_EVENTS, [(1, "pay", "a", ts_at(0)), (1, "create", "", ts_at(1))])
    site.deliver(ORDER_EVENTS, [(2, "create", "", ts_at(2))])
    run_order_payment_status(site.job(RunMode.FINISH), site.source(ORDER_EVENTS))
    assert collect_rows(site.output("payed"), "order_id", "status") == [(1, "paid")]
    assert collect_rows(site.output("timeout"), "order_id", "status") == [(2, "unpaid")]


def test_reconciliation_waits_for_lagging_receipt_feed(site):
    def run_job():
        sources = site.source(ORDER_EVENTS), site.source(RECEIPTS)
        return run_reconcile_payments(site.job(), *sources).select("label", "tx_id")

    site.deliver(
        ORDER_EVENTS, [(1, "pay", tx, ts_at(t)) for tx, t in zip("abc", [0, 0, 999])]
    )
    site.deliver(RECEIPTS, [("x", "card", ts_at(-100))])
    assert run_job().count() == 0

    site.deliver(ORDER_EVENTS, [(1, "pay", "d", ts_at(1000))])
    site.deliver(RECEIPTS, [("a", "card", ts_at(5)), ("y", "card", ts_at(500))])
    assert_same_rows(
        run_job(),
        [("matched", "a"), ("unmatchedPays", "b"), ("unmatchedReceipts", "x")],
    )


def test_interval_join_evicts_expired_state(spark, site):
    site.deliver(
        ORDER_EVENTS, [(1, "pay", "old", ts_at(0)), (2, "pay", "new", ts_at(1000))]
    )
    site.deliver(RECEIPTS, [("old", "card", ts_at(2)), ("other", "card", ts_at(1000))])
    joined_df = run_payment_interval_join(
        site.job(), site.source(ORDER_EVENTS), site.source(RECEIPTS)
    )

    assert collect_rows(joined_df, "tx_id") == [("old",)]
    for side, tx_id in (("right", "new"), ("left", "other")):
        state_df = spark.read.load(
            f"{site.root}/checkpoint/queries/pairs", "statestore", joinSide=side
        )
        assert collect_rows(state_df.select("value.tx_id").distinct()) == [(tx_id,)]


def test_on_time_and_late_rows_go_to_separate_outputs(site):
    site.deliver(LOGINS, [(1, "", "fail", ts_at(10))])
    site.deliver(LOGINS, [(2, "", "fail", ts_at(5)), (3, "", "fail", ts_at(4))])
    late_df = run_event_time_bounded_disorder(
        site.job(files_per_batch=1), site.source(LOGINS)
    )
    assert collect_rows(late_df, "user_id", "watermark") == [(3, ts_at(5))]
    assert_same_rows(site.output("on_time").select("user_id"), [(1,), (2,)])


def test_job_accepts_streaming_dataframe_as_source(spark, site):
    event = f'{{"user_id": "a", "behavior": "Click", "channel": "store", "ts": "{ts_at(1)}"}}'
    for _ in range(3):
        site.deliver_lines(MARKETING_EVENTS, [event])
    reader = spark.readStream.option("maxFilesPerTrigger", 1)
    stream_df = reader.json(site.source(MARKETING_EVENTS), MARKETING_EVENTS.schema)
    totals_df = run_marketing_total(site.job(RunMode.FINISH), stream_df, slide=HOUR)
    assert_same_rows(totals_df, [(ts_at(0), ts_at(3600), "app marketing", "total", 3)])


def test_checkpoint_rejects_changed_window_and_resume_after_finish(site):
    source = site.source(USER_BEHAVIOR)
    site.deliver(USER_BEHAVIOR, [view(0)])
    for _ in range(2):
        assert run_page_views(site.job(RunMode.FINISH), source).count() == 1
    with pytest.raises(ValueError, match="cannot resume"):
        run_page_views(site.job(RunMode.FINISH), source, window=MINUTE)
    with pytest.raises(ValueError, match="finished run"):
        run_page_views(site.job(), source)


def test_new_checkpoint_rejects_output_from_another_checkpoint(site):
    site.deliver(USER_BEHAVIOR, [view(0)])
    run_page_views(site.job(), site.source(USER_BEHAVIOR))
    new_job = replace(site.job(), checkpoint_dir=f"{site.root}/other")
    with pytest.raises(ValueError, match="another checkpoint"):
        run_page_views(new_job, site.source(USER_BEHAVIOR))


def test_restart_before_final_batch_loses_no_windows(site):
    site.deliver(USER_BEHAVIOR, [view(0)])
    run_page_views(site.job(RunMode.FINISH), site.source(USER_BEHAVIOR))
    # Roll back batch 1, in which the end-of-input watermark took effect.
    query_checkpoint = site.root / "checkpoint/queries/pv count"
    for log_dir in (
        query_checkpoint / "offsets",
        query_checkpoint / "commits",
        site.root / "out/pv count/_spark_metadata",
    ):
        for name in ("1", ".1.crc"):
            (log_dir / name).unlink()
    assert (
        run_page_views(site.job(RunMode.FINISH), site.source(USER_BEHAVIOR)).count()
        == 1
    )


@contextmanager
def running_live(site, run):
    """Run a job in the background and yield its future and a ``wait_until`` polling helper."""

    def wait_until(condition):
        deadline = time.monotonic() + 90
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    job = site.job(RunMode.LIVE, poll_every=SECOND / 5)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run, job, site.source(USER_BEHAVIOR))
        try:
            yield future, wait_until
        finally:
            for query in site.spark.streams.active:
                query.stop()


def test_live_job_processes_new_files_until_stopped(site):
    visitors_output = site.job().output(
        "visitors", "window_end timestamp, visitors bigint"
    )
    with running_live(site, run_unique_visitors_bitmap) as (future, wait_until):
        for batch_id in range(2):
            site.deliver(USER_BEHAVIOR, [view(0, user=batch_id)])
            wait_until(partial(visitors_output.has, batch_id))
    assert_same_rows(future.result(), [(ts_at(3600), 2)])


def test_live_ranking_includes_earlier_batches(site):
    ranking_output = site.job().output(
        "ranking", "window_end timestamp, view_count bigint"
    )
    with running_live(site, run_hot_items) as (_, wait_until):
        site.deliver(USER_BEHAVIOR, [view(0), view(310)])
        wait_until(lambda: ranking_output.read().count() == 1)
        site.deliver(USER_BEHAVIOR, [view(610)])
        wait_until(lambda: ranking_output.read().count() == 2)
    assert_same_rows(ranking_output.read(), [(ts_at(300), 1), (ts_at(600), 2)])
