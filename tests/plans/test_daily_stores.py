from tests.support import assert_same_rows, ts_at, make_df, collect_rows, write_feed
from tillstream.plans.alerts import (
    get_alert_store,
    write_alerts,
    write_labelled_outputs,
)
from tillstream.plans.robots import exclude_automated_visitors
from tillstream.sources.feeds import USER_BEHAVIOR

SCHEMA = "label string, subject bigint, alert_ts timestamp"


def test_rerun_overwrites_only_the_days_it_covers(spark, tmp_path):
    other_day_alert = ("timeout", 3, ts_at(86400))
    first_run = [
        ("login fail", 1, ts_at(0)),
        ("blacklist", 2, ts_at(0)),
        other_day_alert,
    ]
    rerun = [("login fail", 9, ts_at(1))]
    store = get_alert_store(spark, str(tmp_path))
    for alerts in (first_run, rerun, rerun):
        write_alerts(make_df(spark, SCHEMA, alerts), store)

    for stored_df in (store.read(), spark.read.parquet(str(tmp_path))):
        assert_same_rows(
            stored_df.select("label", "subject", "alert_ts"), [*rerun, other_day_alert]
        )
    assert len(list(tmp_path.glob("label=timeout/alert_day=2024-03-10/*.parquet"))) == 1


def test_rerunning_query_writes_no_new_files(spark, awkward_dir, tmp_path):
    first_result = collect_rows(
        write_labelled_outputs(spark, awkward_dir, store_dir=str(tmp_path))
    )
    files = set(tmp_path.rglob("*"))
    assert_same_rows(
        write_labelled_outputs(spark, awkward_dir, store_dir=str(tmp_path)),
        first_result,
    )
    assert set(tmp_path.rglob("*")) == files


def test_automated_users_are_excluded_only_on_flagged_days(spark, tmp_path):
    def run_query(**options):
        traffic_df = exclude_automated_visitors(
            spark, str(tmp_path), store_dir=store_dir, **options
        )
        totals_df = traffic_df.groupBy().sum("human_views", "automated_views")
        return (
            *collect_rows(totals_df),
            spark.read.parquet(f"{store_dir}/clean").count(),
        )

    store_dir = f"{tmp_path}/store"
    rows = [
        (user, 1, 1, "pv", ts_at(3600 * hour))
        for user in (19, 20)
        for hour in range(user)
    ]
    rows += [(None, 1, 1, "pv", ts_at(3600 * hour)) for hour in range(24)]
    rows += [(20, 1, 1, "buy", ts) for ts in (ts_at(0), ts_at(86400), None)]
    write_feed(tmp_path, USER_BEHAVIOR, rows)

    assert run_query() == run_query() == ((43, 20), 45)
    assert collect_rows(
        spark.read.parquet(f"{store_dir}/automated_users"), "user_id"
    ) == [(20,)]
    assert run_query(active_hours=21) == ((63, 0), 66)
    assert (
        spark.read.schema("user_id bigint")
        .parquet(f"{store_dir}/automated_users")
        .count()
        == 0
    )
