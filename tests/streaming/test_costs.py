"""Check that the cost of a micro-batch does not grow with the number of earlier batches."""

from functools import cache

import numpy as np
import pytest
from pyspark.sql import DataFrameReader

from tests.streaming.site import JobHarness, make_log_line, view
from tests.support import ts_at
from tillstream import catalog
from tillstream.sources.feeds import (
    ACCESS_LOG,
    AD_CLICKS,
    LANDING_LINES,
    LOGINS,
    ORDER_EVENTS,
    USER_BEHAVIOR,
)
from tillstream.streaming.job import StreamJob

JOBS = catalog.discover_jobs()
NUM_BATCHES = 7
ROW_FACTORIES = {
    USER_BEHAVIOR.name: lambda key, seconds: view(seconds, user=key),
    ACCESS_LOG.name: lambda key, seconds: make_log_line(seconds, f"/{key}"),
    AD_CLICKS.name: lambda key, seconds: (key, 1, "north", "", ts_at(seconds)),
    LOGINS.name: lambda key, seconds: (key, "", "fail", ts_at(seconds)),
    ORDER_EVENTS.name: lambda key, seconds: (key, "create", "", ts_at(seconds)),
    LANDING_LINES.name: lambda key, seconds: (
        "order_events",
        "a.csv",
        f"{key},pay,a,{seconds}",
    ),
}


def deliver_hourly_batch(site, feed, hour):
    """Write five rows with keys unique to this hour and timestamps within one minute."""
    make_row = ROW_FACTORIES[feed.name]
    site.deliver(
        feed, [make_row(10_000 * (5 * hour + n), 3600 * hour + n) for n in range(5)]
    )


@pytest.fixture(scope="module")
def files_read():
    """Record the input files of every non-streaming Parquet read."""
    files = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths, **options):
        df = original_parquet(reader, *paths, **options)
        files.extend(df.inputFiles())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", parquet_spy)
        yield files


@pytest.fixture(scope="module")
def costs(spark, tmp_path_factory, files_read, streams_run, run_cases):
    root = tmp_path_factory.mktemp("costs")

    def measure_costs(name, feed):
        """Return the number of files read and state rows updated by each batch."""
        site = JobHarness(spark, root / name)
        batch_costs = []

        def get_cumulative_costs():
            all_progress = [
                progress
                for query in list(streams_run)
                for progress in get_progress(query)
            ]
            job_progress = (
                progress
                for progress in all_progress
                if f"{site.root}/" in progress.sources[0].description
            )
            state_rows = sum(
                state.numRowsUpdated
                for progress in job_progress
                for state in progress.stateOperators
            )
            return np.array(
                [sum(f"{site.root}/" in file for file in list(files_read)), state_rows]
            )

        class MeasuredJob(StreamJob):
            def run(self, **parameters):
                before = get_cumulative_costs()
                super().run(**parameters)
                batch_costs.append(get_cumulative_costs() - before)

        history_dirs = [site.source(ORDER_EVENTS)] if feed is LANDING_LINES else []
        for hour in range(NUM_BATCHES):
            deliver_hourly_batch(site, feed, hour)
            JOBS[name](site.job(kind=MeasuredJob), *history_dirs, site.source(feed))
        assert not list(site.root.glob("checkpoint/tables/*_passed/*"))
        return np.transpose(batch_costs)

    get_final_progress = cache(lambda query: query.recentProgress)

    def get_progress(query):
        return [] if query.isActive else get_final_progress(query)

    return run_cases(measure_costs)


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("hot_urls_live_revisions", ACCESS_LOG),
        ("cap_ad_clicks", AD_CLICKS),
        ("url_view_counts", ACCESS_LOG),
        ("order_status_changes", ORDER_EVENTS),
        ("login_failures_by_arrival", LOGINS),
        ("upsert_order_status", LANDING_LINES),
        ("unique_visitors_bitmap", USER_BEHAVIOR),
        ("drop_resent_events", USER_BEHAVIOR),
    ],
    ids=str,
)
def test_equal_sized_batches_have_constant_cost(request, costs, name, feed):
    file_counts, state_rows = costs[request.node.name].result()
    assert file_counts[-1] + state_rows[-1] > 0
    assert len(set(state_rows[2:])) == 1
    assert max(file_counts[4:]) <= max(file_counts[1:4]) + 1
