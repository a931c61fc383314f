"""Check that approximate queries stay within their documented error bounds."""

from datetime import date

from pyspark.sql.functions import col, lit, when

from tests.support import assert_same_rows, ts_at, make_feed_df, collect_rows, run_sql
from tillstream.plans.items import find_heavy_hitters, heavy_hitter_items
from tillstream.plans.orders import pay_delay_quantiles
from tillstream.plans.reach import (
    count_new_visitors,
    estimate_reach,
    new_visitors_approx,
    write_daily_sketches,
    visitor_sketch_rollup,
)
from tillstream.sources.feeds import USER_BEHAVIOR
from tillstream.streaming.traffic import approx_unique_visitors


def run_exact_query(data_dir, required_columns, sql):
    """Run SQL over ``views``: page views with non-null required columns and a derived ``day``."""
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in ["ts", *required_columns]
    )
    views_sql = f"SELECT *, ts::DATE AS day FROM user_behavior WHERE behavior = 'pv' AND {not_null_filter}"
    return sorted(collect_rows(run_sql(data_dir, f"WITH views AS ({views_sql}) {sql}")))


def is_close(estimate, truth):
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def make_views_df(spark, *users_per_day):
    rows = [
        (u, 1, 1, "pv", ts_at(86400 * n))
        for n, users in enumerate(users_per_day)
        for u in users
    ]
    return make_feed_df(spark, USER_BEHAVIOR, rows)


def test_hourly_visitor_estimates_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR, count(*), count(DISTINCT user_id)
        FROM views GROUP BY 1
    """
    estimates = sorted(collect_rows(approx_unique_visitors(spark, data_dir)))
    for approx, exact in zip(
        estimates, run_exact_query(data_dir, ["user_id"], sql), strict=True
    ):
        assert approx[:2] == exact[:2] and is_close(approx[2], exact[2])


def test_daily_and_weekly_reach_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT category_id, days.day, count(DISTINCT user_id) FILTER (views.day = days.day),
            count(DISTINCT user_id)
        FROM (SELECT DISTINCT category_id, day FROM views) days
        JOIN views USING (category_id)
        WHERE views.day BETWEEN days.day - 6 AND days.day
        GROUP BY 1, 2
    """
    exact_rows = run_exact_query(data_dir, ["user_id", "category_id"], sql)
    estimates = sorted(collect_rows(visitor_sketch_rollup(spark, data_dir)))
    for approx, exact in zip(estimates, exact_rows, strict=True):
        assert approx[:2] == exact[:2] and all(map(is_close, approx[2:], exact[2:]))


def test_adding_a_day_preserves_existing_sketches(spark, tmp_path):
    write_daily_sketches(make_views_df(spark, [1, 2]), str(tmp_path))
    first_day_files = set(tmp_path.rglob("*.parquet"))
    write_daily_sketches(make_views_df(spark, [], [2, 3]), str(tmp_path))

    assert first_day_files < set(tmp_path.rglob("*.parquet"))
    expected = [(1, date(2024, 3, 9), 2, 2), (1, date(2024, 3, 10), 2, 3)]
    assert_same_rows(estimate_reach(spark, str(tmp_path)), expected)


def test_new_visitors_are_never_overcounted(spark, data_dir):
    sql = """
        SELECT day, count(*), count(*) FILTER (day = first_day)
        FROM (
            SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
            FROM views
        )
        GROUP BY 1
    """
    estimates = sorted(collect_rows(new_visitors_approx(spark, data_dir)))
    for approx, exact in zip(
        estimates, run_exact_query(data_dir, ["user_id"], sql), strict=True
    ):
        assert approx[:2] == exact[:2] and 0 <= exact[2] - approx[2] <= max(
            2, 0.02 * exact[2]
        )


def test_incremental_run_resumes_from_stored_state(spark, tmp_path):
    count_new_visitors(make_views_df(spark, [1, 2]), str(tmp_path))
    next_day = date(2024, 3, 10)
    for _ in range(2):
        counts_df = count_new_visitors(
            make_views_df(spark, [4], [2, 3, 4]), str(tmp_path), since=next_day
        )
        assert_same_rows(counts_df, [(next_day, 3, 1)])


def test_heavy_hitters_per_day(spark, data_dir):
    sql = """
        SELECT day, item_id, count(*), (sum(count(*)) OVER (PARTITION BY day))::BIGINT
        FROM views GROUP BY 1, 2
    """
    reported = {
        row[:2]: row[2:] for row in collect_rows(heavy_hitter_items(spark, data_dir))
    }
    for day, item, views, total in run_exact_query(data_dir, ["item_id"], sql):
        if (day, item) in reported:
            estimate, day_views = reported.pop((day, item))
            assert (
                day_views == total and abs(estimate - views) <= 0.005 * total <= views
            )
        else:
            assert views < 0.01 * total
    assert not reported


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    item = when(row_id % 100 == 0, -1).when(row_id % 210 == 1, -2).otherwise(row_id)
    views_df = spark.range(200_000).select(
        item.alias("item_id"), lit(ts_at(0)).alias("ts")
    )
    [(item_id, estimate)] = collect_rows(
        find_heavy_hitters(views_df), "item_id", "views_estimate"
    )
    assert item_id == -1 and abs(estimate - 2000) <= 500


def test_pay_delay_rank_error_is_within_half_a_percentile(spark, data_dir):
    sql = """
        SELECT created::DATE, list((epoch_us(paid) - epoch_us(created)) / 1000000)
        FROM (
            SELECT min(ts) FILTER (event_type = 'create') AS created,
                min(ts) FILTER (event_type = 'pay') AS paid
            FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id
        )
        WHERE created IS NOT NULL AND paid IS NOT NULL
        GROUP BY 1
    """
    delays = dict(collect_rows(run_sql(data_dir, sql)))
    rows = collect_rows(pay_delay_quantiles(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (day, pct) for day in delays for pct in (50, 90, 95, 99)
    }
    for day, pct, count, seconds in rows:
        assert count == len(delays[day]) and seconds in delays[day]
        assert (
            sum(delay <= seconds for delay in delays[day]) >= (pct - 0.5) / 100 * count
        )
        assert (
            sum(delay < seconds for delay in delays[day]) <= (pct + 0.5) / 100 * count
        )
