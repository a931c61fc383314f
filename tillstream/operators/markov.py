"""Removal effects: each state's contribution to reaching a goal in an absorbing Markov chain.

Let ``N`` be the fundamental matrix, where ``N[a, b]`` is the expected number of visits to ``b``
starting from ``a``. The full matrix is quadratic in the number of states, but only ``N[b, a]`` for
each edge ``(a, b)`` is needed. These entries are computed by eliminating states, lowest degree
first, and back-substituting in reverse order (Erisman and Tinney, "On computing certain elements of
the inverse of a sparse matrix", CACM 1975). Sparse matrices are DataFrames with ``source``,
``target`` and ``value`` columns.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillstream.operators.graphs import normalize_edge_weights
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import ordered_scan, sum_before
from tillstream.session import checkpoint_dataframe

_EDGE_COLUMNS = ["source", "target"]


@dataclass(frozen=True)
class _EliminationStep:
    """The matrices from one round of state elimination, kept for back-substitution.

    ``links`` holds the edges among the eliminated states. ``stays`` holds the expected visits to
    them before exiting when starting from one of them, and ``entries`` the same after a transition
    from a remaining state. ``exits`` holds the probability of exiting to each remaining state.
    """

    links: DataFrame
    stays: DataFrame
    entries: DataFrame
    exits: DataFrame


def removal_effects(
    transitions: DataFrame, start: str, goal: str, block_size: int = 256
) -> DataFrame:
    """Compute the fraction of walks from ``start`` to ``goal`` that pass through each ``state``.

    ``transitions`` has ``source``, ``target`` and ``weight``, and every walk must terminate. A walk
    visits state ``s`` with probability ``N[start, s] / N[s, s]`` and then reaches the goal with
    probability ``N[s, goal]``. No task solves more than ``block_size`` states at once.
    ``removal_effect`` is null if the goal is unreachable.
    """
    probabilities = checkpoint_dataframe(
        normalize_edge_weights(transitions).withColumnRenamed("share", "value")
    )
    states = probabilities.select(
        explode(array(*_EDGE_COLUMNS)).alias("state")
    ).distinct()
    # Zero-weight edges leave the chain unchanged but get their transposed entries of N computed.
    state = col("state")
    placeholder_edges = [(state, state), (state, lit(start)), (lit(goal), state)]
    edges = probabilities
    for source, target in placeholder_edges:
        edges = edges.union(states.select(source, target, lit(0.0)))

    eliminations = []
    while not (edges := checkpoint_dataframe(_sum_by_edge(edges))).isEmpty():
        elimination, edges = _eliminate_states(edges, block_size)
        eliminations.append(elimination)
    visits = edges.limit(0)
    for elimination in reversed(eliminations):
        visits = checkpoint_dataframe(_back_substitute(elimination, visits))

    def select_entries(
        value_alias: str, endpoint: str, other_state: Column | str
    ) -> DataFrame:
        filtered_df = visits.filter(
            col("target" if endpoint == "source" else "source") == other_state
        )
        return filtered_df.select(
            col(endpoint).alias("state"), col("value").alias(value_alias)
        )

    to_goal = select_entries("to_goal", "source", goal)
    goal_prob = to_goal.filter(state == start).agg(F.max("to_goal")).scalar()
    goal_via_state_prob = zeroifnull(
        col("from_start") / col("from_itself") * col("to_goal")
    )
    effect = least(
        greatest(try_divide(goal_via_state_prob, goal_prob), lit(0.0)), lit(1.0)
    )
    return (
        select_entries("from_itself", "source", col("source"))
        .join(select_entries("from_start", "target", start), "state", "left")
        .join(to_goal, "state", "left")
        .select("state", when(goal_prob > 0, effect).alias("removal_effect"))
    )


def _eliminate_states(
    edges: DataFrame, block_size: int
) -> tuple[_EliminationStep, DataFrame]:
    """Eliminate independent blocks of states and return the step and the reduced chain's edges.

    States are assigned to blocks in order of degree. A state with a neighbour in an earlier block
    is deferred to a later round, so no edge connects two eliminated blocks.
    """
    endpoints = edges.select(explode(array(*_EDGE_COLUMNS)).alias("state"))
    degrees = checkpoint_dataframe(endpoints.groupBy("state").count())
    ranked_states = ordered_scan(
        degrees, [], ["count", "state"], rank=sum_before(lit(1))
    )
    blocks = checkpoint_dataframe(
        ranked_states.select("state", floor(col("rank") / block_size))
    )
    source_block = col("source_block")
    target_block = col("target_block")
    later_endpoint = when(source_block > target_block, col("source")).otherwise(
        col("target")
    )
    deferred_states = (
        _join_block_ids(edges, blocks)
        .filter(source_block != target_block)
        .select(later_endpoint)
    )
    eliminated_states = blocks.join(
        deferred_states.toDF("state").distinct(), "state", "left_anti"
    )
    labeled_edges = checkpoint_dataframe(_join_block_ids(edges, eliminated_states))

    def select_edges(condition: Column) -> DataFrame:
        return labeled_edges.filter(condition).select(*_EDGE_COLUMNS, "value")

    def solve_block(block: pa.Table) -> pa.Table:
        labels = np.concatenate(
            [block[endpoint].to_numpy() for endpoint in ("source", "target")]
        )
        states, state_indices = np.unique(labels, return_inverse=True)
        transition_matrix = np.zeros((len(states), len(states)))
        reachable = np.eye(len(states))
        edge_index = tuple(state_indices.reshape(2, -1))
        transition_matrix[edge_index], reachable[edge_index] = (
            block["value"].to_numpy(),
            1,
        )
        for _ in range(len(states).bit_length()):
            reachable = np.sign(reachable @ reachable)
        sources, targets = np.nonzero(reachable)
        visits = np.linalg.inv(np.eye(len(states)) - transition_matrix)[
            sources, targets
        ]
        return pa.table(
            {"source": states[sources], "target": states[targets], "value": visits}
        )

    from_block = source_block.isNotNull()
    to_block = target_block.isNotNull()
    edges_by_block = labeled_edges.filter(from_block & to_block).groupBy("source_block")
    block_visits = checkpoint_dataframe(
        edges_by_block.applyInArrow(solve_block, edges.schema)
    )
    in_edges = select_edges(~from_block & to_block)
    exit_probs = _multiply_matrices(block_visits, select_edges(from_block & ~to_block))
    elimination = _EliminationStep(
        select_edges(from_block & to_block),
        block_visits,
        _multiply_matrices(in_edges, block_visits),
        exit_probs,
    )
    return elimination, select_edges(~from_block & ~to_block).union(
        _multiply_matrices(in_edges, exit_probs)
    )


def _back_substitute(elimination: _EliminationStep, visits: DataFrame) -> DataFrame:
    """Extend ``visits`` with the entries of ``N`` for the eliminated states' transposed edges."""
    entries = elimination.entries.toDF("before", "state", "entry")
    paths = entries.join(elimination.exits.toDF("state", "after", "exit"), "state")
    paths = lookup_join(
        paths, visits.toDF("after", "before", "back"), ["after", "before"]
    )
    outbound_visits = paths.groupBy("state", "before").agg(
        F.sum(col("exit") * col("back")).alias("out")
    )
    inbound_visits = paths.groupBy("after", "state").agg(
        F.sum(col("back") * col("entry"))
    )

    transposed_edges = elimination.links.select("target", "source").toDF(*_EDGE_COLUMNS)
    reentry_visits = (
        transposed_edges.join(entries.withColumnRenamed("state", "target"), "target")
        .join(
            outbound_visits.withColumnRenamed("state", "source"), ["source", "before"]
        )
        .select(*_EDGE_COLUMNS, col("out") * col("entry"))
    )
    internal_visits = _sum_by_edge(
        elimination.stays.join(transposed_edges, _EDGE_COLUMNS, "left_semi").union(
            reentry_visits
        )
    )
    return visits.union(outbound_visits).union(inbound_visits).union(internal_visits)


def _join_block_ids(edges: DataFrame, blocks: DataFrame) -> DataFrame:
    for endpoint in _EDGE_COLUMNS:
        edges = lookup_join(
            edges, blocks.toDF(endpoint, f"{endpoint}_block"), [endpoint], "left"
        )
    return edges


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    terms = left.toDF("source", "via", "first").join(
        right.toDF("via", "target", "second"), "via"
    )
    return _sum_by_edge(terms.withColumn("value", col("first") * col("second")))


def _sum_by_edge(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*_EDGE_COLUMNS).agg(F.sum("value").alias("value"))
