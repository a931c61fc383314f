"""Skew-resistant ordered scans and folds over each key's rows.

A plain window function sorts all rows of a key in one task. :func:`ordered_scan` splits hot keys
into chunks of similar size, evaluates the window within each chunk, and propagates one summary row
per chunk to the key's other chunks. :func:`fold_preceding` does the same for operations that no
built-in aggregate can express. Results never depend on the chunk boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_prepend,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    get,
    greatest,
    last,
    lit,
    lpad,
    max_by,
    min_by,
    sort_array,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.functions.times import floor_div
from tillstream.operators.rows import prevent_filter_pushdown
from tillstream.session import get_shuffle_partitions

_CHUNKS_PER_PARTITION = 4
_MAX_CHUNKS = 2**15
_SAMPLES_PER_CHUNK = 16
_FOLD_BLOCK_SIZE = 32


@dataclass(frozen=True)
class ScanMeasure:
    """An aggregate over a key's preceding or following rows, excluding the current row."""

    value: Column
    over_rows: Callable[[Column], Column]
    of_chunk: Column
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def previous(value: Column) -> ScanMeasure:
    """Return a measure for the nearest preceding non-null value."""
    chunk_agg = max_by(value, when(value.isNotNull(), col("_position")))
    return ScanMeasure(value, partial(last, ignorenulls=True), chunk_agg, coalesce)


def following(value: Column) -> ScanMeasure:
    """Return a measure for the nearest following non-null value."""
    chunk_agg = min_by(value, when(value.isNotNull(), col("_position")))
    return ScanMeasure(
        value, partial(last, ignorenulls=True), chunk_agg, coalesce, looks_ahead=True
    )


def max_before(value: Column) -> ScanMeasure:
    """Return a measure for the maximum of the preceding values, null if there are none."""
    return ScanMeasure(value, F.max, F.max(value), greatest)


def sum_before(value: Column) -> ScanMeasure:
    """Return a measure for the sum of the preceding values, 0 if there are none."""
    return ScanMeasure(
        value,
        F.sum,
        F.sum(value),
        lambda chunk_sum, carry: zeroifnull(chunk_sum) + zeroifnull(carry),
    )


def ordered_scan(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: ScanMeasure
) -> DataFrame:
    """Add one column per measure, computed over each key's rows sorted by ``order``.

    ``keys`` may be empty, but key values must not be null. The order columns must be integers,
    strings or timestamps, and should be unique within a key, because tied rows stay in one chunk.
    Finding chunk boundaries scans the key and order columns twice, so checkpoint an expensive input
    first.
    """
    hashed_df = df.withColumn("_key", xxhash64(lit(0), *keys))
    sort_key = _encode_sort_key(hashed_df, ["_key", *order])
    boundaries = _find_skew_boundaries(hashed_df, sort_key)
    is_hot_key = col("_key").isin({boundary.key for boundary in boundaries})
    sort_key_df = hashed_df.withColumn("_position", when(is_hot_key, sort_key))
    chunked_df = _assign_chunk_ids(
        sort_key_df, [boundary.position for boundary in boundaries]
    )
    chunk_keys = [*keys, "_chunk"] if boundaries or not keys else keys
    scanned_df = chunked_df.withColumns(
        {
            name: _aggregate_over_window(m, m.value, chunk_keys, order)
            for name, m in measures.items()
        }
    )

    carry_cols = dict.fromkeys(measures, lit(None))
    if boundaries:
        # One row per chunk of a hot key, so the row count is bounded regardless of input size.
        chunk_summaries = (
            chunked_df.filter(is_hot_key)
            .groupBy(*chunk_keys)
            .agg(*(m.of_chunk.alias(name) for name, m in measures.items()))
        )
        carry_df = chunk_summaries.withColumns(
            {
                f"_{name}": _aggregate_over_window(m, col(name), keys, ["_chunk"])
                for name, m in measures.items()
            }
        )
        scanned_df = scanned_df.join(carry_df.drop(*measures), chunk_keys, "left")
        carry_cols = {name: col(f"_{name}") for name in measures}

    result_cols = (
        m.combine(col(name), carry_cols[name]).alias(name)
        for name, m in measures.items()
    )
    return scanned_df.select(*df.columns, *result_cols)


def fold_preceding(
    df: DataFrame, keys: Sequence[str], compose: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add ``earlier``: the ``step`` values of the key's preceding rows, composed in order.

    ``number`` must be a non-negative, increasing row index within each key, and ``compose`` must be
    associative. Steps are composed recursively in small blocks, so no group exceeds one block
    however many rows a key has. ``earlier`` is null for a key's first row.
    """
    max_index = df.agg(F.max("number")).first()[0] or 0
    return _fold_levels(df, keys, compose, max_index)


def _fold_levels(
    df: DataFrame,
    keys: Sequence[str],
    compose: Callable[[Column, Column], Column],
    max_index: int,
) -> DataFrame:
    steps = col("_steps")
    composed_step = aggregate(
        F.slice(steps, 2, _FOLD_BLOCK_SIZE), get(steps, 0), compose
    )
    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", floor_div(col("number"), _FOLD_BLOCK_SIZE))
    preceding_steps = collect_list("step").over(
        _preceding_rows_window(block_keys, ["number"])
    )
    steps_df = blocked_df.withColumn("_steps", preceding_steps)

    if max_index >= _FOLD_BLOCK_SIZE:
        sorted_steps = sort_array(collect_list(struct("number", "step")))["step"]
        block_summaries = (
            blocked_df.groupBy(*block_keys)
            .agg(sorted_steps.alias("_steps"))
            .select(*keys, col("_block").alias("number"), composed_step.alias("step"))
        )
        block_prefixes = _fold_levels(
            block_summaries, keys, compose, max_index // _FOLD_BLOCK_SIZE
        )
        block_prefixes = block_prefixes.select(
            *keys, col("number").alias("_block"), "earlier"
        )
        steps_df = steps_df.join(block_prefixes, block_keys).withColumn(
            "_steps", array_compact(array_prepend(steps, col("earlier")))
        )
    return steps_df.select(*df.columns, composed_step.alias("earlier"))


def _preceding_rows_window(keys: Sequence[str], order: Sequence[Column | str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_over_window(
    measure: ScanMeasure, value: Column, keys: Sequence[str], order: Sequence[str]
) -> Column:
    direction = desc if measure.looks_ahead else asc
    return measure.over_rows(value).over(
        _preceding_rows_window(keys, [direction(name) for name in order])
    )


def _encode_sort_key(df: DataFrame, order: Sequence[str]) -> Column:
    """Encode the columns as an order-preserving string, much cheaper to compare than a struct."""
    dtypes = dict(df.dtypes)

    def encode_column(name: str) -> Column:
        if dtypes[name] == "string":
            return concat(lit("0"), F.hex(name))
        long_value = (
            unix_micros(name)
            if dtypes[name] == "timestamp"
            else col(name).cast("bigint")
        )
        return lpad(F.hex(long_value.bitwiseXOR(-(2**63))), 16, "0")

    return concat_ws(" ", *(coalesce(encode_column(name), lit("")) for name in order))


def _find_skew_boundaries(df: DataFrame, sort_key: Column) -> list[Row]:
    """Return the boundaries at which to split hot keys into chunks, in ascending order.

    Boundaries are evenly spaced quantiles of a bounded sample. A quantile is kept only if the
    quantiles on either side of it belong to the same key.
    """
    num_chunks = min(
        _CHUNKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_CHUNKS
    )
    stride = _SAMPLES_PER_CHUNK
    sample_df = df.sample(min(1.0, num_chunks * stride / max(df.count(), 1)), seed=0)
    sample_point = struct(sort_key.alias("position"), col("_key").alias("key"))
    sorted_samples = sample_df.agg(
        sort_array(collect_list(sample_point)).alias("probes")
    )

    def is_hot_key_boundary(_: Column, index: Column) -> Column:
        lower = get("probes", index - stride)
        upper = get("probes", index + stride)
        return (index % stride == 0) & (lower["key"] == upper["key"])

    return sorted_samples.select(F.filter("probes", is_hot_key_boundary)).first()[0]


def _assign_chunk_ids(df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Add ``_chunk``: the number of boundaries at or before ``_position``, by binary search."""
    chunk_id = col("_chunk")
    chunked_df = df.withColumn("_chunk", lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        stride = 2**level
        midpoints = split(lit(",".join(boundaries[stride - 1 :: 2 * stride])), ",")
        in_upper_half = get(midpoints, chunk_id) <= col("_position")
        chunked_df = chunked_df.withColumn(
            "_chunk", 2 * chunk_id + when(in_upper_half, 1).otherwise(0)
        )
    return prevent_filter_pushdown(chunked_df, "_chunk")
