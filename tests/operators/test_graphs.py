import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests import by_hand
from tests.support import make_df, collect_rows
from tillstream.operators.graphs import connected_components, page_rank
from tillstream.operators.markov import removal_effects
from tillstream.session import settings_applied


def make_weighted_edges_df(spark, weights):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    return make_df(spark, "source string, target string, weight bigint", rows)


def test_connected_components_with_long_chain_split_across_tasks(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-500, 500), 600)
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges = [
        *pairwise(chain),
        *star,
        (2**63 - 1, 2**63 - 1),
        (5000, 5001),
        (5001, 5000),
    ]
    rng.shuffle(edges)

    with settings_applied(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        components_df = connected_components(
            make_df(spark, "source bigint, target bigint", edges), 50
        )
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(components_df):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == by_hand.components(edges)


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(make_df(spark, "source bigint, target bigint", [])).count()
        == 0
    )


def test_page_rank_handles_rank_sink_dangling_node_and_isolated_node(spark):
    weights = {("a", "b"): 3, ("a", "end"): 1, ("b", "c"): 1, ("c", "b"): 5}
    nodes = ["a", "b", "c", "end", "lone"]
    nodes_df = make_df(spark, "node string", [(node,) for node in nodes])
    ranks_df = page_rank(nodes_df, make_weighted_edges_df(spark, weights), damping=0.5)
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        by_hand.page_rank(nodes, weights, 0.5), rel=1e-7
    )


@pytest.mark.parametrize("block_states", [256, 2])
def test_removal_effects_match_reference_implementation(spark, block_states):
    weights = {
        ("start", "a"): 50,
        ("start", "b"): 30,
        ("start", "useless"): 10,
        ("a", "a"): 1,
        ("a", "b"): 5,
        ("a", "goal"): 20,
        ("a", "loss"): 60,
        ("b", "a"): 1,
        ("b", "goal"): 90,
        ("useless", "loss"): 10,
    }
    transitions_df = make_weighted_edges_df(spark, weights)
    effects = dict(
        collect_rows(removal_effects(transitions_df, "start", "goal", block_states))
    )
    expected = by_hand.removal_effects(weights, "start", "goal")
    assert {state: effects[state] for state in expected} == pytest.approx(expected)


def test_removal_effects_with_thousands_of_rare_states(spark):
    rng, weights = random.Random(7), Counter()
    for _ in range(3000):
        path = [
            rng.choice("abc") + str(rng.randrange(1200)) * (rng.random() < 0.4)
            for _ in "123"
        ]
        weights.update(pairwise(["start", *path, rng.choice(["goal", "loss", "loss"])]))
    effects = dict(
        collect_rows(
            removal_effects(make_weighted_edges_df(spark, weights), "start", "goal")
        )
    )

    sampled_states = [
        "a",
        *rng.sample(sorted(set(effects) - {"start", "goal", "loss"}), 5),
    ]
    expected = by_hand.removal_effects(weights, "start", "goal", sampled_states)
    assert len(effects) > 2000
    assert {state: effects[state] for state in sampled_states} == pytest.approx(
        expected
    )


def test_removal_effects_are_null_without_conversions(spark):
    transitions_df = make_weighted_edges_df(
        spark, {("start", "a"): 1, ("a", "loss"): 1}
    )
    assert (
        dict(collect_rows(removal_effects(transitions_df, "start", "goal")))["a"]
        is None
    )
