"""Check the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tillstream.plans.ads import ad_click_billing, cap_ad_clicks
from tillstream.plans.items import item_view_counts, leaderboard_report
from tillstream.plans.traffic import traffic_rollup
from tillstream.plans.weblog import url_view_counts


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def get_final_plan(query):
        result_df = query(spark, data_dirs["supplied"])
        result_df.toArrow()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(item_view_counts)
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan


def test_lines_are_split_once_and_windows_are_exploded_after_shuffle(plan_of):
    plan = plan_of(url_view_counts)
    assert plan.count("split(line") == 1
    assert plan.index("Generate explode(sequence(first_window") < plan.index("Exchange")


@pytest.mark.parametrize("query", [cap_ad_clicks, leaderboard_report])
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


@pytest.mark.parametrize("query", [traffic_rollup, ad_click_billing])
def test_reused_aggregate_is_computed_once(plan_of, query):
    assert plan_of(query).count("FileScan") == 1
