"""Check that clock skew detection finds every outlier and shuffles only the rows near one."""

import random
from statistics import median_low

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    ts_at,
    make_df,
    collect_rows,
    collect_shuffle_stats,
)
from tillstream.functions.times import DAY
from tillstream.operators.event_time import compute_local_medians
from tillstream.session import settings_applied
from tillstream.sources.batch_log import BatchLog
from tillstream.sources.feeds import LOGINS
from tillstream.streaming.clocks import run_quarantine_bad_clocks
from tillstream.streaming.job import RunMode


def make_numbered_timestamps_df(spark, timestamps):
    return make_df(spark, "number bigint, ts timestamp", list(enumerate(timestamps)))


def test_local_medians_shuffle_only_rows_near_outliers(spark):
    timestamps = [ts_at(seconds) for seconds in range(5000)]
    timestamps[2500] -= 30 * DAY
    with settings_applied(spark, LARGE_TABLE_CONF):
        shuffle_stats = collect_shuffle_stats(
            compute_local_medians(
                make_numbered_timestamps_df(spark, timestamps), 5, DAY
            )
        )
    assert 0 < sum(shuffled_rows for _, _, shuffled_rows in shuffle_stats) < 100


@pytest.mark.parametrize(
    ("reach", "most_broadcast"), [(0, 1000), (1, 1000), (4, 1000), (4, 0)]
)
def test_every_outlier_gets_exact_local_median(
    spark, monkeypatch, reach, most_broadcast
):
    rng = random.Random(3)
    timestamps = [
        ts_at(n) + rng.choices([0, -2, 2], [60, 1, 1])[0] * DAY for n in range(600)
    ]
    timestamps = [
        ts_at(0) + 9 * DAY,
        *timestamps,
        *(ts + 5 * DAY for ts in timestamps),
        ts_at(0),
    ]
    expected = {
        (n, ts, median_low(timestamps[max(n - reach, 0) : n + reach + 1]))
        for n, ts in enumerate(timestamps)
    }
    monkeypatch.setattr(
        "tillstream.operators.joins._MOST_BROADCAST_ROWS", most_broadcast
    )
    medians = collect_rows(
        compute_local_medians(
            make_numbered_timestamps_df(spark, timestamps), reach, DAY
        )
    )

    assert len(medians) == len(set(medians))
    assert (
        {row for row in expected if abs(row[1] - row[2]) > DAY}
        <= set(medians)
        <= expected
    )


def test_numbered_rows_are_written_without_extra_shuffle(site, monkeypatch):
    plans, original_append = [], BatchLog.append

    def append_spy(log, df, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_append(log, df, batch_id)

    monkeypatch.setattr(BatchLog, "append", append_spy)
    timestamps = [ts_at(1), ts_at(2), ts_at(3) + 2 * DAY, ts_at(4), ts_at(5)]
    site.deliver(LOGINS, [(1, "", "fail", ts) for ts in timestamps])
    with settings_applied(site.spark, LARGE_TABLE_CONF):
        quarantined_df = run_quarantine_bad_clocks(
            site.job(RunMode.FINISH), site.source(LOGINS), feed=LOGINS
        )

    assert_same_rows(
        quarantined_df.select("ts", "feed_ts", "verdict"),
        [(timestamps[2], ts_at(4), "fast")],
    )
    assert site.output("clean/logins").count() == 4
    assert plans and not [plan for plan in plans if "Exchange hashpartitioning" in plan]
    assert not list(site.root.glob("checkpoint/_scratch-*"))
