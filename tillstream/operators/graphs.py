"""Iterative graph algorithms over edge tables with ``source`` and ``target`` columns.

Each algorithm runs to convergence and stores intermediate results in the shared checkpoint
directory.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    try_divide,
    when,
    xxhash64,
)

from tillstream.operators.joins import lookup_join
from tillstream.session import checkpoint_dataframe, get_shared_dir
from tillstream.sources.storage import scratch_folder

_ITERATIONS_PER_CHECK = 6
_RELAY_NODE_ID = -1


def connected_components(edges: DataFrame, edges_per_batch: int = 250_000) -> DataFrame:
    """Return one row per ``node`` with the ID of its connected ``component``.

    Each iteration contracts every node into the lowest-hash node it is known to be connected to,
    which shrinks even a long path by a constant factor (Bögeholz, Brand and Todor, "In-database
    connected component analysis", ICDE 2020). The merge mappings are then composed from the last
    iteration to the first. Node IDs must be integers. A task processes about ``edges_per_batch``
    edges at a time. Partitions are coalesced as the graph shrinks, which saves the last iterations.
    """
    spark = edges.sparkSession
    with scratch_folder(spark, get_shared_dir(spark)) as scratch_dir:
        mappings, edge_count = [], edges.count()
        while edge_count or not mappings:
            coalesced_edges = edges.coalesce(edge_count // edges_per_batch + 1)
            mappings.append(
                _materialize(
                    _find_merge_targets(
                        coalesced_edges, len(mappings), edges_per_batch
                    ),
                    scratch_dir,
                )
            )
            edges = _materialize(_contract_edges(edges, mappings[-1]), scratch_dir)
            edge_count = edges.count()

        components = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = components.toDF("component", "final")
            components = lookup_join(
                mapping, final_labels, ["component"], "left"
            ).select("node", coalesce("final", "component").alias("component"))
        return checkpoint_dataframe(components)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank of each ``node`` as ``importance``.

    With probability ``damping`` the random walk follows an edge, chosen in proportion to
    ``weight``. Otherwise, and from dangling nodes, it teleports to a uniformly random node. Power
    iteration stops once no node's relative change in one iteration exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = nodes.sparkSession
    node_ids = checkpoint_dataframe(
        nodes.select("node", monotonically_increasing_id().alias("id"))
    )
    teleport_mass = when(col("target") == _RELAY_NODE_ID, 0).otherwise(1 - damping)
    updated_rank = teleport_mass + damping * F.sum(col("share") * col("mass"))

    with scratch_folder(spark, get_shared_dir(spark)) as scratch_dir:
        transitions = _materialize(
            _build_transition_edges(node_ids, edges), scratch_dir
        )

        def update_ranks(ranks: DataFrame) -> DataFrame:
            contributions = lookup_join(
                transitions, ranks.select("source", "mass"), ["source"]
            )
            return (
                contributions.groupBy("target").agg(updated_rank).toDF("source", "mass")
            )

        # Iterations preserve the total mass, so starting from the right total speeds convergence.
        ranks = (
            transitions.groupBy("target")
            .agg(teleport_mass / (1 - damping))
            .toDF("source", "mass")
        )
        max_change = 1.0
        while max_change > tolerance:
            for _ in range(_ITERATIONS_PER_CHECK - 1):
                ranks = update_ranks(ranks)
            ranks = checkpoint_dataframe(
                update_ranks(ranks).join(ranks.toDF("source", "before"), "source")
            )
            relative_change = F.abs(1 - try_divide("before", "mass"))
            max_change = ranks.agg(F.max(relative_change)).first()[0] or 0

    node_ranks = ranks.join(node_ids.toDF("node", "source"), "source")
    total_mass = node_ranks.agg(F.sum("mass")).scalar()
    return node_ranks.select("node", (col("mass") / total_mass).alias("importance"))


def normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``weight`` with its ``share`` of the source's total outgoing weight."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    share = (col("weight") / col("leaving")).alias("share")
    return lookup_join(edges, out_weights, ["source"]).select("source", "target", share)


def _find_merge_targets(edges: DataFrame, seed: int, edges_per_batch: int) -> DataFrame:
    """Map each node to the lowest-hash node connected to it within any one batch of edges."""

    def coalesce_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.ChunkedArray]]:
        for first_batch in batches:
            buffered = [first_batch]
            while (
                sum(map(len, buffered)) < edges_per_batch
                and (next_batch := next(batches, None)) is not None
            ):
                buffered.append(next_batch)
            yield pa.Table.from_batches(buffered).columns

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(iter(batches)):
            source, target, source_hash, target_hash = (
                column.to_numpy() for column in batch
            )
            hashes = np.r_[source_hash, target_hash]
            endpoints = np.r_[source, target]
            nodes, first_indices, node_indices = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            hash_order = np.argsort(hashes[first_indices])
            edge_index = np.argsort(hash_order)[node_indices].reshape(2, -1)
            parent = np.arange(len(nodes))
            while np.ptp(roots := parent[edge_index], axis=0).any():
                np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch(
                {"node": nodes[hash_order], "reached": nodes[hash_order[parent]]}
            )

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col).alias(f"{node_col}_hash")

    return (
        edges.select(col("source").cast("bigint"), col("target").cast("bigint"))
        .select("*", hash_node("source"), hash_node("target"))
        .mapInArrow(find_local_roots, "node bigint, reached bigint")
        .groupBy("node")
        .agg(min_by("reached", hash_node("reached")).alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    endpoints = ["source", "target"]
    cross_edges = _relabel_edges(edges, mapping).filter(col("source") != col("target"))
    return (
        cross_edges.select(least(*endpoints), greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using a mapping from old to new node IDs."""
    for endpoint in ("source", "target"):
        joined_df = lookup_join(edges, mapping.toDF(endpoint, "_new"), [endpoint])
        edges = joined_df.drop(endpoint).withColumnRenamed("_new", endpoint)
    return edges


def _build_transition_edges(node_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Build transition probabilities by node ID, routing dangling nodes through a relay node.

    The virtual relay node links to every node. It delays the dangling mass by one iteration, which
    scales all real nodes equally, and avoids a separate job to sum that mass in every iteration.
    """
    transitions = checkpoint_dataframe(
        normalize_edge_weights(_relabel_edges(edges, node_ids))
    )
    dangling_nodes = node_ids.select(col("id").alias("source")).join(
        transitions.select("source").distinct(), "source", "left_anti"
    )
    relay = lit(_RELAY_NODE_ID)
    to_relay = dangling_nodes.select("source", relay, lit(1.0))
    from_relay = node_ids.select(relay, "id", lit(1 / max(node_ids.count(), 1)))
    # With this zero-weight self-loop every node has an in-edge, and so a row after each iteration.
    relay_loop = node_ids.sparkSession.range(1, numPartitions=1).select(
        relay, relay, lit(0.0)
    )
    return transitions.union(to_relay).union(from_relay).union(relay_loop)


def _materialize(df: DataFrame, base_dir: str) -> DataFrame:
    # Unlike a checkpoint, Parquet gives the optimizer the true size, not a compounded estimate.
    path = f"{base_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
