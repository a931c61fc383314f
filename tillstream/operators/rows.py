"""Helpers for reshaping, splitting and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline_outer,
    least,
    lit,
    sequence,
    struct,
)

from tillstream.session import get_shuffle_partitions

_MAX_COPIES_PER_CHUNK = 4096
_ROWS_PER_TASK = 2**20


def get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in df.dtypes)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Stop downstream filters from recomputing expensive columns and their dependencies.

    The optimizer inlines a column's expression into each filter that it pushes down, but it cannot
    push a filter through the outer generator that produces the column.
    """
    other_columns = (name for name in df.columns if name not in columns)
    return df.select(*other_columns, inline_outer(array(struct(*columns))))


def to_key_value(
    df: DataFrame, key: Sequence[Column | str], value: Column
) -> DataFrame:
    """Project each row to a ``key`` struct, a ``value`` and ``ts``. The key may be a constant."""
    return df.select(struct(*key).alias("key"), value.alias("value"), "ts")


def split_by(
    df: DataFrame, label_col: Column, labels: Sequence[str]
) -> dict[str, DataFrame]:
    """Return one DataFrame per label, containing the rows where ``label_col`` equals that label."""
    return {label: df.filter(label_col == label) for label in labels}


def repartition_by_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the row count bound ``max_rows``.

    Adaptive query execution never adds partitions to an aggregation, and it sizes them by
    compressed bytes, which is a poor estimate of the memory needed to group narrow rows.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), max_rows // _ROWS_PER_TASK + 1
    )
    return df.repartition(num_partitions, *keys)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, indexed from 0 in the ``copy`` column.

    Rows with large counts are first split into chunks that are distributed across tasks.
    """
    count = col(count_col)
    chunk_start = col("_first")
    chunk_offsets = sequence(lit(0), count - 1, lit(_MAX_COPIES_PER_CHUNK))
    copy_indices = sequence(
        chunk_start, least(chunk_start + _MAX_COPIES_PER_CHUNK, count) - 1
    )
    return (
        df.withColumn("_first", explode(chunk_offsets))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, chunk_start)
        .withColumn("copy", explode(copy_indices))
        .drop("_first", count_col)
    )
