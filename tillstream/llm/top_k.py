"""Exact top-k inner-product search using histogram-based selection instead of sorting scores.

Queries and candidates are paired in tiles of bounded size. Each pass rescores all pairs and merges
the per-tile histograms to narrow the range containing each query's k-th score. Once that range is a
single value, a final pass keeps the pairs at or above it. The full score matrix is never stored or
shuffled.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    shiftleft,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.arrays import flat_values
from tillstream.llm.frames import materialize
from tillstream.operators.ranking import top_n_per_group
from tillstream.session import new_work_dir

_BIN_BITS = 9
_SCORES_PER_CHUNK = 2**20
_MAX_SCORE = 2**61
_SCORE_SENTINEL = -(2**62)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, or to null if it is null or not finite."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(x.cast("double") * scale))

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need a ``vec_id`` and an integer ``vector``. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Ties of any size are broken by the smaller id. With
    ``exclude_self``, a query never matches its own id.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the minimum vector. Other columns are ignored, and an empty input
    gives an empty result. Raises ``ValueError`` if the scores could overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    work_dir = new_work_dir(queries.sparkSession, "top-k")
    queries, query_blocks, query_norm = _assign_blocks(
        queries, "row", block_rows, work_dir
    )
    candidates, candidate_blocks, candidate_norm = _assign_blocks(
        candidates, "column", block_rows, work_dir
    )
    score_bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9))
    if score_bound >= _MAX_SCORE:
        raise ValueError("inner products of these vectors may not fit in 64 bits")

    def map_tiles(query_df: DataFrame, reducer: Callable, schema: str) -> DataFrame:
        def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return _score_tile(
                query_block, candidate_block, reducer, exclude_self, score_bound
            )

        query_groups = query_df.withColumn(
            "column", _explode_block_ids(candidate_blocks)
        ).groupBy("row", "column")
        candidate_groups = candidates.withColumn(
            "row", _explode_block_ids(query_blocks)
        ).groupBy("row", "column")
        return query_groups.cogroup(candidate_groups).applyInArrow(
            process_tile, f"query_id bigint, {schema}"
        )

    # Invariant: each query's k-th score lies in [floor, floor + 2 ** remaining_bits).
    floors = queries.withColumn("floor", lit(-score_bound).cast("bigint"))
    remaining_bits = (2 * score_bound).bit_length()
    while remaining_bits:
        remaining_bits = max(remaining_bits - _BIN_BITS, 0)
        reducer = partial(_build_top_histograms, k=k, shift=remaining_bits)
        kth_bins = _find_kth_bins(
            map_tiles(floors, reducer, "bin bigint, count bigint"), k
        )
        new_floor = col("floor") + shiftleft("bin", remaining_bits)
        narrowed = floors.join(kth_bins, "vec_id").withColumn("floor", new_floor)
        floors = materialize(narrowed.drop("bin"), work_dir)

    matches = map_tiles(
        floors, partial(_select_top_k_candidates, k=k), "vec_id bigint, score bigint"
    )
    ranked = top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    df: DataFrame, block_col: str, block_rows: int, work_dir: str
) -> tuple[DataFrame, int, float]:
    """Return the valid rows with ``block_col`` added, the block count and the maximum L2 norm."""
    valid_df = (
        df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
        .filter(col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    valid_df = materialize(valid_df, work_dir)
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    row_count, max_norm = valid_df.agg(count("*"), sqrt(F.max(squared_norm))).first()
    num_blocks = max(math.ceil(row_count / block_rows), 1)
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    return valid_df.withColumn(block_col, block_id), num_blocks, max_norm or 0.0


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _find_kth_bins(tile_histograms: DataFrame, k: int) -> DataFrame:
    """Merge tile histograms and find the bin of each query's k-th score (its lowest, if fewer)."""
    histograms = tile_histograms.groupBy("query_id", "bin").agg(
        F.sum("count").alias("count")
    )
    descending_window = Window.partitionBy("query_id").orderBy(desc("bin"))
    return (
        histograms.withColumn(
            "above", F.sum("count").over(descending_window) - col("count")
        )
        .filter(col("above") < k)
        .groupBy(col("query_id").alias("vec_id"))
        .agg(F.min("bin").alias("bin"))
    )


def _score_tile(
    queries: pa.Table,
    candidates: pa.Table,
    reducer: Callable,
    exclude_self: bool,
    score_bound: int,
) -> pa.Table:
    """Score a tile in chunks of queries, apply ``reducer`` to each and concatenate the results."""
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    floors = queries["floor"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    # Floating point is much faster, and exact while every sum stays below 2 ** 53.
    dtype = np.float64 if score_bound < 2**53 else np.int64
    query_matrix = _to_matrix(queries, dtype)
    candidate_matrix = _to_matrix(candidates, dtype)
    dim = min(query_matrix.shape[1], candidate_matrix.shape[1])

    tables = []
    for rows in np.array_split(
        np.arange(len(query_matrix)),
        len(query_matrix) * len(ids) // _SCORES_PER_CHUNK + 1,
    ):
        scores = (query_matrix[rows, :dim] @ candidate_matrix[:, :dim].T).astype(
            np.int64
        )
        if exclude_self:
            scores[query_ids[rows, None] == ids] = _SCORE_SENTINEL
        query_indices, columns = reducer(scores, floors[rows, None], ids)
        tables.append(pa.table({"query_id": query_ids[rows][query_indices], **columns}))
    return pa.concat_tables(tables)


def _to_matrix(table: pa.Table, dtype: type) -> np.ndarray:
    values, offsets = flat_values(table["vector"].combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _build_top_histograms(
    scores: np.ndarray, floors: np.ndarray, _: np.ndarray, k: int, shift: int
) -> tuple[np.ndarray, dict]:
    """Build each query's score histogram, starting at its floor and ending with an overflow bin.

    Bins with at least ``k`` of this tile's scores above them cannot contain the k-th score and are
    pruned.
    """
    num_bins = 2**_BIN_BITS + 2
    bin_index = np.clip((scores - floors) >> shift, -1, num_bins - 2) + 1
    bin_index += num_bins * np.arange(len(scores))[:, None]
    counts = np.bincount(bin_index.ravel(), minlength=num_bins * len(scores)).reshape(
        -1, num_bins
    )[:, 1:]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (counts_above < k))
    return rows, {"bin": bins, "count": counts[rows, bins]}


def _select_top_k_candidates(
    scores: np.ndarray, kth: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, dict]:
    """Select candidates above the k-th score, plus up to ``k`` ties with the smallest ids."""
    is_tied = scores == kth
    rows, columns = np.nonzero(
        (scores > kth) | (is_tied & (is_tied.cumsum(axis=1) <= k))
    )
    return rows, {"vec_id": ids[columns], "score": scores[rows, columns]}
