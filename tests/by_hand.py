"""Naive reference implementations of the iterative algorithms, used as test oracles."""

from collections import defaultdict

import numpy as np


def components(edges):
    """Return the connected components of the graph as sets of nodes."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
        adjacency[target].add(source)
    result = []
    while adjacency:
        component = set()
        frontier = {next(iter(adjacency))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(adjacency.pop, frontier)) - component
        result.append(frozenset(component))
    return set(result)


def page_rank(nodes, weights, damping=0.85):
    transitions = _build_transition_matrix(nodes, weights)
    transitions[transitions.sum(axis=1) == 0] = 1 / len(nodes)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def removal_effects(weights, start, goal, states_to_remove=None):
    """Compute removal effects by solving the full Markov chain, then again per removed state.

    ``states_to_remove`` defaults to every state with an outgoing transition, except ``start``.
    """
    states = list({state for edge in weights for state in edge} | {goal})

    def conversion_probability(excluded_states):
        transitions = _build_transition_matrix(states, weights)
        transitions[[states.index(state) for state in excluded_states]] = 0
        goal_mask = np.arange(len(states)) == states.index(goal)
        return np.linalg.solve(np.eye(len(states)) - transitions, goal_mask)[
            states.index(start)
        ]

    baseline = conversion_probability([])
    states_to_remove = states_to_remove or {
        state for state, _ in weights if state != start
    }
    return {
        state: 1 - conversion_probability([state]) / baseline
        for state in states_to_remove
    }


def _build_transition_matrix(states, weights):
    state_index = {state: i for i, state in enumerate(states)}
    matrix = np.zeros((len(states), len(states)))
    for (source, target), weight in weights.items():
        matrix[state_index[source], state_index[target]] = weight
    return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
