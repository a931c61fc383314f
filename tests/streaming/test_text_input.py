"""Tests for jobs that read headerless text files. All lines, valid or corrupt, are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, ts_at, collect_rows
from tillstream.session import settings_applied
from tillstream.sources.feeds import (
    ACCESS_LOG,
    LANDING_LINES,
    LOGINS,
    ORDER_EVENTS,
    RECEIPTS,
    USER_BEHAVIOR,
)
from tillstream.streaming.ingest import (
    run_ingest,
    run_ingest_access_log,
    run_quarantine_bad_lines,
    run_scan_text_log,
)
from tillstream.streaming.job import RunMode, StreamJob
from tillstream.streaming.lateness import run_drop_resent_events
from tillstream.streaming.logins import run_login_failures_by_arrival
from tillstream.streaming.payments import run_reconcile_payments
from tillstream.streaming.traffic import run_page_views

START_EPOCH_SECONDS = int(ts_at(0).timestamp())


def test_lines_are_numbered_in_order_across_splits_files_and_runs(spark, site):
    def run_job():
        return run_ingest(site.job(text_input=True), site.source(LOGINS), feed=LOGINS)

    def write_logins(user_ids):
        site.deliver_lines(
            LOGINS,
            [f"{user_id},192.0.2.1,fail,{START_EPOCH_SECONDS}" for user_id in user_ids],
        )

    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        write_logins(range(300))
        write_logins(range(300, 350))
        run_job()
        write_logins([])
        run_job()
        write_logins(range(350, 500))
        run_job()
        assert_same_rows(
            run_job().select("seq", "user_id"), [(n, n) for n in range(500)]
        )


def test_malformed_lines_are_quarantined_unchanged_or_fail_in_strict_mode(site):
    def run_job(strict):
        job = site.job(text_input=True)
        return run_ingest(
            job, site.source(ORDER_EVENTS), feed=ORDER_EVENTS, strict=strict
        )

    site.deliver_lines(
        ORDER_EVENTS,
        [
            f" 1 ,create,,{START_EPOCH_SECONDS}",
            "2,pay",
            f"x ,pay,a,{START_EPOCH_SECONDS}",
        ],
    )
    with pytest.raises(StreamingQueryException, match="too_few_fields in '2,pay'"):
        run_job(strict=True)
    assert not list((site.root / "out").rglob("*.parquet"))

    assert_same_rows(run_job(strict=False), [(0, 1, "create", None, ts_at(0))])
    assert_same_rows(
        site.output("quarantine").select("line", "reason"),
        [
            ("2,pay", "too_few_fields"),
            (f"x ,pay,a,{START_EPOCH_SECONDS}", "bad_number"),
        ],
    )


def test_job_output_can_be_source_of_downstream_job(spark, site):
    ingest_job = site.job(text_input=True)
    dedup_job = StreamJob(spark, f"{site.root}/clean", f"{site.root}/clean-checkpoint")
    for user_ids in ([1, 2], [2, 3]):
        site.deliver_lines(
            LOGINS, [f"{user_id},,fail,{START_EPOCH_SECONDS}" for user_id in user_ids]
        )
        run_ingest(ingest_job, site.source(LOGINS), feed=LOGINS)
    deduped_df = run_drop_resent_events(
        dedup_job, f"{ingest_job.output_dir}/logins", feed=LOGINS
    )
    assert_same_rows(deduped_df.select("seq", "user_id"), [(0, 1), (1, 2), (3, 3)])


@pytest.mark.parametrize("user", ["ann -", "- ann", "ann bo"])
def test_log_timestamps_are_parsed_in_given_time_zone(site, user):
    site.deliver_lines(
        ACCESS_LOG, [f"192.0.2.1 {user} 09/03/2024:08:00:03 +0000 GET /a", "# cut"]
    )
    job = site.job(text_input=True)
    requests_df = run_ingest_access_log(
        job, site.source(ACCESS_LOG), zone="Asia/Shanghai"
    )
    assert_same_rows(requests_df, [(0, "192.0.2.1", "ann", ts_at(3), "GET", "/a")])


def test_windowed_job_reads_csv_and_rejects_malformed_lines(site):
    site.deliver_lines(
        USER_BEHAVIOR,
        [
            f"1,2,3,pv,{START_EPOCH_SECONDS}",
            f",,,pv,{START_EPOCH_SECONDS}",
            f"1,2,3,pv,{START_EPOCH_SECONDS}000",
        ],
    )
    counts_df = run_page_views(
        site.job(RunMode.FINISH, text_input=True), site.source(USER_BEHAVIOR)
    )
    assert_same_rows(counts_df, [(ts_at(0), ts_at(3600), 2)])
    assert collect_rows(site.output("rejected/user_behavior"), "reason") == [
        ("bad_time",)
    ]


def test_line_order_determines_arrival_order(site):
    attempts = [("fail", 10), ("success", 5), ("fail", 11), ("fail", 6)]
    site.deliver_lines(
        LOGINS,
        [
            f"1,,{outcome},{START_EPOCH_SECONDS + seconds}"
            for outcome, seconds in attempts
        ],
    )
    alerts_df = run_login_failures_by_arrival(
        site.job(text_input=True), site.source(LOGINS)
    )
    assert collect_rows(alerts_df, "first_fail_ts", "last_fail_ts") == [
        (ts_at(11), ts_at(6))
    ]


def test_two_csv_feeds_are_reconciled(site):
    site.deliver_lines(
        ORDER_EVENTS,
        [
            f"1,create,,{START_EPOCH_SECONDS}",
            f"1,pay,a,{START_EPOCH_SECONDS}",
            f"2,pay,b,{START_EPOCH_SECONDS}",
        ],
    )
    site.deliver_lines(
        RECEIPTS,
        [f"a,card,{START_EPOCH_SECONDS - 5}", f"b,card,{START_EPOCH_SECONDS + 6}"],
    )
    job = site.job(RunMode.FINISH, text_input=True)
    run_reconcile_payments(job, site.source(ORDER_EVENTS), site.source(RECEIPTS))
    for output, tx_id in [
        ("matched", "a"),
        ("unmatchedPays", "b"),
        ("unmatchedReceipts", "b"),
    ]:
        assert collect_rows(site.output(output), "tx_id") == [(tx_id,)]


@pytest.fixture
def landing_folder(site):
    site.deliver_lines(
        LOGINS, [f"1,,fail,{START_EPOCH_SECONDS}", " \t", "é"], into=LANDING_LINES
    )
    site.deliver_lines(RECEIPTS, ["a,card,1"], into=LANDING_LINES)
    return site.source(LANDING_LINES)


def test_raw_lines_are_partitioned_by_feed(site, landing_folder):
    manifest_df = run_scan_text_log(site.job(text_input=True), landing_folder).drop(
        "file_name"
    )
    assert_same_rows(manifest_df, [("logins", 3, 1, 22, 18), ("receipts", 1, 0, 8, 8)])
    assert collect_rows(site.output("raw/folder=receipts"), "line") == [("a,card,1",)]


def test_accepted_and_rejected_lines_are_reported_per_file(site, landing_folder):
    run_quarantine_bad_lines(site.job(text_input=True), landing_folder)
    report_df = site.output("file_report").select("feed", "accepted", "rejected")
    assert_same_rows(report_df, [("logins", 1, 2), ("receipts", 1, 0)])
    assert site.output("quarantine/folder=logins").count() == 2
