"""DataFrame helpers shared by several operators."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tillstream.session import settings_applied

_MAX_BROADCAST_ROWS = 500_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced and nulls as empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, the full text and ``extra_cols``, to avoid column name collisions."""
    return docs.select(col("doc_id").cast("bigint"), sanitized_text(), *extra_cols)


def unpack_row_struct(
    packed_df: DataFrame, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, replacing fields of the same name.

    Nesting the caller's columns in that struct keeps them from colliding with intermediate columns.
    """
    replaced_names = {name.lower() for name in new_columns}
    retained_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in retained_names),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def materialize(df: DataFrame, base_dir: str) -> DataFrame:
    """Write ``df`` to Parquet in a shared directory, free its shuffle files and read it back."""
    spark = df.sparkSession
    path = f"{base_dir}/{uuid.uuid4().hex}"
    with settings_applied(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is small. Assumes narrow, fixed-width rows."""
    return broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` ids, sampled by hash.

    Labels other than 0 and 1 are ignored, as are ids with conflicting labels.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1))
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(avg(col(label_col).cast("int")).alias("label"))
        .filter(col("label").isin(0, 1))
        .withColumn("label", col("label").cast("int"))
    )
    # Downsample first so that each task does not send its own ``max_rows`` ids to the global limit.
    sample_fraction = min(1.0, (2 * max_rows + 100) / max(valid_labels.count(), 1))
    uniform_hash = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    sampled_labels = (
        valid_labels.filter(uniform_hash < sample_fraction)
        .orderBy(uniform_hash, "doc_id")
        .limit(max_rows)
    )
    return select_texts(docs).join(broadcast(sampled_labels), "doc_id")
