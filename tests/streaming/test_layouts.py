"""Check that jobs read partitioned tables and write a separate partition directory per value."""

import pyarrow.parquet as pq
import pytest

from tests.streaming.site import view
from tests.support import assert_same_rows, ts_at, make_feed_df, collect_rows, run_sql
from tillstream import catalog
from tillstream.reference_sql import load_reference_sql
from tillstream.sources.feeds import LANDING_LINES, USER_BEHAVIOR
from tillstream.streaming.archive import run_archive_behavior_feed
from tillstream.streaming.ingest import run_quarantine_bad_lines, run_scan_text_log

EDGE_CASE_NAMES = [
    "web log",
    "web.log",
    "Web_log",
    "2024feed",
    "订单",
    "a+b/c=%41",
    "",
    "x" * 300,
]


@pytest.mark.parametrize(
    ("name", "feed", "columns"),
    [
        ("ingest_logins", LANDING_LINES, ["feed"]),
        ("scan_text_log", LANDING_LINES, ["feed"]),
        ("page_views", USER_BEHAVIOR, ["behavior"]),
        ("page_views", USER_BEHAVIOR, ["load", "behavior"]),
    ],
)
def test_partitioned_and_unpartitioned_inputs_give_same_rows(
    spark, data_dirs, site, name, feed, columns
):
    unpartitioned_dir = data_dirs["supplied"]
    query = catalog.discover_queries()[name]
    df = feed.read(spark, unpartitioned_dir).selectExpr("*", "seq % 2 AS load")
    df.write.partitionBy(columns).parquet(feed.path(site.root))
    assert_same_rows(
        query(spark, str(site.root)),
        run_sql(unpartitioned_dir, load_reference_sql(query)),
    )


def test_discovers_partitions_created_after_stream_is_defined(spark, site):
    job = site.job()
    source = site.source(USER_BEHAVIOR)
    sink = job.append("copy", job.table(source, USER_BEHAVIOR.schema))
    names = [*EDGE_CASE_NAMES[:6], None]
    df = make_feed_df(
        spark, USER_BEHAVIOR, [(1, 2, -3, name, ts_at(0)) for name in names]
    )
    df.write.partitionBy("category_id", "behavior").parquet(source, mode="append")
    job.run()
    assert_same_rows(sink.read(), df)


@pytest.mark.parametrize(
    ("run", "output"),
    [(run_scan_text_log, "raw"), (run_quarantine_bad_lines, "quarantine")],
)
def test_each_feed_name_gets_its_own_partition(site, run, output):
    names = [*EDGE_CASE_NAMES, "x" * 301]
    site.deliver(LANDING_LINES, [(name, "a.csv", "a line") for name in names])
    run(site.job(), site.source(LANDING_LINES))
    partition_dirs = (site.root / "out" / output).glob("folder=*")
    feeds_per_partition = [
        pq.read_table(path, partitioning=None)["feed"].to_pylist()
        for path in partition_dirs
    ]
    assert sorted(feeds_per_partition) == sorted([name] for name in names)


def test_archive_compacts_only_partitions_with_multiple_files(site):
    def run_archive():
        summary_df = run_archive_behavior_feed(
            site.job(files_per_batch=1), site.source(USER_BEHAVIOR)
        )
        files = set(site.output("archive").inputFiles())
        return dict(collect_rows(summary_df, "behavior", "row_count")), files

    site.deliver(
        USER_BEHAVIOR,
        [(1, 1, 1, name, ts_at(0)) for name in [*EDGE_CASE_NAMES, "pv", None]],
    )
    _, files_before = run_archive()
    for seconds in (1, 2):
        site.deliver(USER_BEHAVIOR, [view(seconds)])
    counts, files_after = run_archive()

    assert counts == {**dict.fromkeys(EDGE_CASE_NAMES, 1), "pv": 3}
    assert (
        len(files_after)
        == len(files_before)
        == len(files_before & files_after) + 1
        == len(counts)
    )
    assert run_archive() == (counts, files_after)
