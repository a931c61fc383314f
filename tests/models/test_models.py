"""Test that each model meets its quality threshold on held-out data, without data leakage."""

import json
import shutil
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    ts_at,
    make_feed_df,
    collect_rows,
    run_sql,
    collect_shuffle_stats,
)
from tillstream.models.click_fraud import click_fraud_scores, score_clickers
from tillstream.models.forecast import traffic_forecast
from tillstream.models.propensity import purchase_propensity
from tillstream.models.recommendations import Recommender, recommend_items
from tillstream.models.segments import segment_users, visitor_segments
from tillstream.plans.ads import read_clicks
from tillstream.session import settings_applied
from tillstream.sources.feeds import AD_CLICKS, CLICK_REVIEWS, USER_BEHAVIOR

PAGE_VIEWS_SQL = "user_behavior WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL"


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def roc_area(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def quality(model_dir):
    return json.loads((model_dir / "quality.json").read_text())


def collect_scores(result, *columns):
    return {row[:-1]: row[-1] for row in collect_rows(result, *columns)}


def test_recommendations_outperform_popularity_baseline(spark, large_dir, tmp_path):
    pairs_sql = f"SELECT DISTINCT user_id, item_id FROM {PAGE_VIEWS_SQL}"
    train_pairs = set(
        collect_rows(run_sql(large_dir, f"{pairs_sql} AND ts < '2024-03-10'"))
    )
    test_pairs = set(
        collect_rows(run_sql(large_dir, f"{pairs_sql} AND ts::DATE = '2024-03-10'"))
    )
    item_counts = Counter(item for _, item in train_pairs)
    user_counts = Counter(user for user, _ in train_pairs)
    popular_items = sorted(item_counts, key=lambda item: (-item_counts[item], item))
    baseline = {
        (user, item)
        for user, n_viewed in user_counts.items()
        for item in [
            item
            for item in popular_items[: n_viewed + 10]
            if (user, item) not in train_pairs
        ][:10]
    }

    rows = sorted(
        collect_rows(recommend_items(spark, large_dir, model_dir=str(tmp_path)))
    )
    assert [row[:2] for row in rows] == [
        (u, rank) for u in sorted(user_counts) for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3]))
    recommended = {(user, item) for user, _, item, _ in rows}
    assert len(recommended) == len(rows) and not recommended & train_pairs

    hits = len(recommended & test_pairs)
    baseline_hits = len(baseline & test_pairs)
    assert hits >= 1.15 * baseline_hits
    assert quality(tmp_path) == dict(
        cutoff="2024-03-10", hits=hits, baseline_hits=baseline_hits
    )


def test_recommendations_are_top_scoring_unviewed_items(spark):
    rng = np.random.default_rng(7)
    category_by_item = {item: [None, 1, 2, 3][item % 4] for item in range(40)}
    pairs = {
        (user, int(item) % 40) for user in range(30) for item in rng.zipf(1.3, user + 1)
    }
    pairs |= {(99, item) for item in range(40)} | {(98, item) for item in range(2, 40)}
    views = make_feed_df(
        spark,
        USER_BEHAVIOR,
        [(u, i, category_by_item[i], "pv", ts_at(0)) for u, i in pairs],
    )

    item_counts = Counter(item for _, item in pairs)
    category_counts = Counter(category_by_item[item] for _, item in pairs)
    user_category_counts = Counter(
        (user, category_by_item[item]) for user, item in pairs
    )
    actual_scores = defaultdict(list)
    for user, _, _, score in sorted(collect_rows(Recommender(views).personal(5))):
        actual_scores[user].append(score)
    for user in {user for user, _ in pairs}:
        scores = [
            item_counts[item]
            * (
                user_category_counts[user, category] / category_counts[category]
                + 10 / len(pairs)
            )
            for item, category in category_by_item.items()
            if (user, item) not in pairs
        ]
        assert actual_scores[user] == pytest.approx(sorted(scores, reverse=True)[:5])


def test_recommender_rows_per_task_stay_bounded_with_many_users(spark, monkeypatch):
    rows = [(user, user % 40, 1, "pv", ts_at(0)) for user in range(1000)]
    monkeypatch.setattr("tillstream.operators.rows._ROWS_PER_TASK", 1500, raising=False)
    with settings_applied(spark, LARGE_TABLE_CONF):
        shuffles = collect_shuffle_stats(
            Recommender(make_feed_df(spark, USER_BEHAVIOR, rows)).personal(10)
        )

    assert max(
        shuffled_rows for keys, _, shuffled_rows in shuffles if "place" in keys
    ) == 2 * len(rows)
    assert (
        max(shuffled_rows / n_tasks for _, n_tasks, shuffled_rows in shuffles) <= 1500
    )


@pytest.mark.parametrize("front_places", [0, 12])
def test_recommendations_include_items_beyond_top_category_ranks(
    spark, monkeypatch, front_places
):
    rows = [
        (user, item, item % 3, "pv", ts_at(0))
        for user in range(30)
        for item in range(user + 1)
    ]
    views = make_feed_df(spark, USER_BEHAVIOR, rows)
    expected = collect_rows(Recommender(views).personal(5))

    monkeypatch.setattr("tillstream.models.recommendations._FRONT_PLACES", front_places)
    assert len(expected) == sum(min(5, n_unviewed) for n_unviewed in range(30))
    assert_same_rows(Recommender(views).personal(5), expected)


def test_purchase_propensity_meets_auc_and_calibration_thresholds(
    spark, large_dir, tmp_path
):
    statement = """
        SELECT user_id, count(*) FILTER (ts < '2024-03-10') AS past_events,
            count(*) FILTER (ts < '2024-03-10' AND behavior = 'buy') AS past_buys,
            count(*) FILTER (ts::DATE = '2024-03-10' AND behavior = 'buy') > 0 AS bought
        FROM user_behavior WHERE user_id IS NOT NULL GROUP BY user_id HAVING past_events > 0
    """
    ground_truth = run_sql(large_dir, statement).to_pandas()
    predicted = (
        purchase_propensity(spark, large_dir, model_dir=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    users = predicted.merge(ground_truth)

    assert len(users) == len(ground_truth) == len(predicted)
    auc = roc_area(users.buy_probability, users.bought)
    assert auc >= 0.72 and quality(tmp_path)["roc_area"] == pytest.approx(
        auc, abs=0.002
    )
    assert 1 / 1.5 <= users.buy_probability.mean() / users.bought.mean() <= 1.5


def test_fraud_scores_meet_auc_threshold_and_saved_model_reproduces_them(
    spark, large_dir, tmp_path
):
    scored = click_fraud_scores(spark, large_dir, model_dir=str(tmp_path)).toArrow()
    users = scored.to_pandas().merge(
        pd.read_parquet(CLICK_REVIEWS.path(large_dir)), how="left"
    )
    test_users = users[users.role == "test"]

    assert (users.is_fraud.isna() == (users.role == "unreviewed")).all()
    assert (test_users.user_id % 5 == 0).all() and users.fraud_score.between(0, 1).all()
    auc = roc_area(test_users.fraud_score, test_users.is_fraud.astype(bool))
    assert auc >= 0.78 and quality(tmp_path)["roc_area"] == pytest.approx(
        auc, abs=0.002
    )

    columns = ["user_id", "click_count", "fraud_score"]
    rescored = score_clickers(read_clicks(spark, large_dir), str(tmp_path))
    assert collect_scores(rescored, *columns) == pytest.approx(
        collect_scores(scored, *columns)
    )


def test_fraud_scores_ignore_test_set_labels(spark, data_dir, tmp_path):
    flipped_labels_sql = (
        "SELECT user_id, is_fraud <> (user_id % 5 = 0) AS is_fraud FROM click_reviews"
    )
    pq.write_table(run_sql(data_dir, flipped_labels_sql), CLICK_REVIEWS.path(tmp_path))
    shutil.copy(AD_CLICKS.path(data_dir), tmp_path)
    original_scores, relabeled_scores = (
        collect_scores(
            click_fraud_scores(spark, str(input_dir)), "user_id", "fraud_score"
        )
        for input_dir in (data_dir, tmp_path)
    )
    assert relabeled_scores == pytest.approx(original_scores)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (recommend_items, ["user_id", "rank", "item_id", "score"]),
        (purchase_propensity, ["user_id", "buy_probability"]),
        (traffic_forecast, ["category_id", "hour_start", "predicted_views"]),
    ],
)
def test_predictions_ignore_held_out_day(spark, awkward_dir, tmp_path, query, columns):
    history = run_sql(awkward_dir, "FROM user_behavior WHERE ts < '2024-03-10'")
    pq.write_table(history, USER_BEHAVIOR.path(tmp_path))
    full, truncated = (
        collect_scores(query(spark, str(path)), *columns)
        for path in (awkward_dir, tmp_path)
    )
    assert full and truncated == pytest.approx(full)


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, large_dir
):
    users = visitor_segments(spark, large_dir).toArrow().to_pandas()
    points = users[["fav_share", "cart_share", "buy_share"]]
    centroids = points.groupby(users.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.97
    inertia = distances[np.arange(len(users)), users.segment].sum()
    assert inertia <= 0.35 * ((points - points.mean()) ** 2).sum().sum()


@pytest.mark.parametrize("behaviors", [["pv"], ["pv", "fav", "cart", "buy"]])
def test_segment_count_matches_number_of_distinct_points(spark, behaviors):
    rows = [
        (user, 1, 1, action, None)
        for user, action in enumerate(behaviors + ["pv"] * 500)
    ]
    segments = (
        segment_users(make_feed_df(spark, USER_BEHAVIOR, rows))
        .select("segment")
        .distinct()
    )
    assert segments.count() == len(behaviors)


def test_forecast_outperforms_flat_baseline(spark, large_dir, tmp_path):
    statement = """
        SELECT category_id, count(*) FILTER (ts::DATE = '2024-03-10') AS actual_views,
            count(*) FILTER (ts::DATE BETWEEN '2024-03-04' AND '2024-03-09') / 6 AS baseline_views
        FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    daily = run_sql(large_dir, statement).to_pandas().set_index("category_id")
    hourly = (
        traffic_forecast(spark, large_dir, model_dir=str(tmp_path))
        .toArrow()
        .to_pandas()
    )

    assert len(hourly) == 24 * len(daily)
    pd.testing.assert_frame_equal(
        hourly.groupby("category_id")[daily.columns].sum(), daily
    )
    error = (hourly.predicted_views - hourly.actual_views).abs().sum()
    assert error <= 0.75 * (hourly.baseline_views - hourly.actual_views).abs().sum()
    assert quality(tmp_path)["absolute_error"] == pytest.approx(error)
