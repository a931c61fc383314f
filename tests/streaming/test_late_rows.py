"""Check that out-of-order rows are never lost and one skewed clock cannot advance event time."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.streaming.site import make_log_line, view
from tests.support import assert_same_rows, ts_at, collect_rows, run_sql
from tillstream import catalog
from tillstream.functions.times import DAY, MINUTE
from tillstream.reference_sql import load_reference_sql
from tillstream.sources.feeds import ACCESS_LOG, LOGINS, ORDER_EVENTS, USER_BEHAVIOR
from tillstream.streaming.clocks import run_quarantine_bad_clocks
from tillstream.streaming.job import RunMode
from tillstream.streaming.lateness import run_late_tolerant_counts
from tillstream.streaming.logins import run_login_failures_by_event_time
from tillstream.streaming.orders import run_order_pay_timeouts
from tillstream.streaming.traffic import run_page_views

SECONDS_PER_DAY = DAY.total_seconds()


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("page_views", USER_BEHAVIOR),
        ("item_view_counts", USER_BEHAVIOR),
        ("user_sessions", USER_BEHAVIOR),
        ("order_pay_timeouts", ORDER_EVENTS),
    ],
)
def test_results_match_reference_sql_excluding_late_rows(site, awkward_dir, name, feed):
    table = pq.read_table(feed.path(awkward_dir))
    for offset in range(0, len(table), len(table) // 4):
        site.deliver_table(feed, table[offset : offset + len(table) // 4])
    result_df = catalog.discover_jobs()[name](
        site.job(RunMode.FINISH, files_per_batch=1), site.source(feed)
    )

    late_rows = site.output(f"late/{feed}").select(table.column_names).toArrow()
    is_late = pc.field("seq").isin(late_rows["seq"])
    assert 0 < len(late_rows) < len(table) / 4
    assert_same_rows(late_rows, table.filter(is_late))
    pq.write_table(table.filter(~is_late), feed.path(site.root))
    assert_same_rows(
        result_df,
        run_sql(site.root, load_reference_sql(catalog.discover_queries()[name])),
    )


@pytest.mark.parametrize("in_its_own_file", [False, True])
def test_single_far_future_row_does_not_make_other_rows_late(site, in_its_own_file):
    initial_rows = [view(0), view(1)]
    future_rows = [view(40 * SECONDS_PER_DAY)]
    for rows in (
        [initial_rows, future_rows] if in_its_own_file else [initial_rows + future_rows]
    ):
        site.deliver(USER_BEHAVIOR, rows)
    site.deliver(
        USER_BEHAVIOR, [view(seconds) for seconds in range(100)] + [view(3610)]
    )

    source = site.source(USER_BEHAVIOR)
    assert collect_rows(
        run_page_views(site.job(files_per_batch=1), source), "page_views"
    ) == [(102,)]
    final_df = run_page_views(site.job(RunMode.FINISH), source)
    assert_same_rows(
        final_df.drop("window_end"),
        [(ts_at(0), 102), (ts_at(3600), 1), (ts_at(40 * SECONDS_PER_DAY), 1)],
    )


def test_watermark_advances_when_feed_resumes_after_long_gap(site):
    for seconds in (0, 1, 40 * SECONDS_PER_DAY, 40 * SECONDS_PER_DAY + 1):
        site.deliver(USER_BEHAVIOR, [view(seconds)])
    counts_df = run_page_views(site.job(files_per_batch=1), site.source(USER_BEHAVIOR))
    assert_same_rows(counts_df, [(ts_at(0), ts_at(3600), 2)])


def test_ignored_event_type_still_triggers_timeout(site):
    site.deliver(
        ORDER_EVENTS, [(1, "create", "", ts_at(0)), (2, "modify", "", ts_at(20_000))]
    )
    statuses_df = run_order_pay_timeouts(site.job(), site.source(ORDER_EVENTS))
    assert collect_rows(statuses_df, "order_id", "status") == [(1, "timeout")]


def test_login_is_on_time_at_five_second_delay_and_late_at_six(site):
    site.deliver(LOGINS, [(1, "", "fail", ts_at(seconds)) for seconds in (3, 6, 10)])
    site.deliver(LOGINS, [(1, "", "fail", ts_at(seconds)) for seconds in (5, 4)])
    job = site.job(RunMode.FINISH, files_per_batch=1)
    alerts_df = run_login_failures_by_event_time(job, site.source(LOGINS))
    assert collect_rows(alerts_df, "first_fail_ts", "last_fail_ts") == [
        (ts_at(5), ts_at(6))
    ]
    assert collect_rows(site.output("late/logins"), "ts", "watermark") == [
        (ts_at(4), ts_at(5))
    ]


def test_late_requests_revise_published_count_after_restart(site):
    def deliver_and_run(*requests):
        site.deliver(ACCESS_LOG, [make_log_line(*request) for request in requests])
        run_late_tolerant_counts(
            site.job(), site.source(ACCESS_LOG), window=MINUTE, slide=MINUTE
        )
        published_df = site.output("counts").filter("url = '/a'").orderBy("batch_id")
        return collect_rows(
            published_df, "window_end", "first_count", "final_count", "dropped"
        )

    initial = (ts_at(60), 1, 1, 0)
    revised = (ts_at(60), 1, 2, 1)
    assert deliver_and_run((0, "/a"), (120, "/b")) == [initial]
    assert deliver_and_run((1, "/a"), (180, "/b"), (2, "/a")) == [initial, revised]
    assert deliver_and_run((999, "/b")) == [initial, revised]


def test_row_is_buffered_until_neighbours_arrive_and_routed_to_exactly_one_output(site):
    def deliver_and_run(mode, *offsets):
        site.deliver(
            LOGINS, [(1, "", "fail", seconds and ts_at(seconds)) for seconds in offsets]
        )
        source = site.source(LOGINS)
        quarantined_df = run_quarantine_bad_clocks(
            site.job(mode), source, feed=LOGINS, neighbours=2
        )
        return quarantined_df.select("ts", "feed_ts", "verdict")

    assert (
        deliver_and_run(RunMode.CATCH_UP, 1, 2, None, 3, SECONDS_PER_DAY + 5).count()
        == 0
    )
    quarantined_df = deliver_and_run(
        RunMode.FINISH, 4, 5, SECONDS_PER_DAY + 6, 6, 7, -SECONDS_PER_DAY
    )
    assert_same_rows(
        quarantined_df,
        [
            (ts_at(SECONDS_PER_DAY + 5), ts_at(4), "fast"),
            (ts_at(-SECONDS_PER_DAY), ts_at(6), "slow"),
        ],
    )
    expected_clean = [
        (ts_at(seconds),) for seconds in (1, 2, 3, 4, 5, SECONDS_PER_DAY + 6, 6, 7)
    ]
    assert_same_rows(site.output("clean/logins").select("ts"), expected_clean)
    assert site.output("rejected/logins").count() == 1
