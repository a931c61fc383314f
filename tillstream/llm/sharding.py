"""Partition a corpus into size-limited shards with extendible hashing.

A bucket holds the rows whose hash starts with its prefix. Only oversized buckets are split, on the
next hash bit, so all other shard assignments stay stable as the corpus grows (Fagin et al.,
"Extendible hashing", TODS 1979). The implementation uses only built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    explode,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from tillstream.llm.frames import broadcast_if_small, materialize, unpack_row_struct
from tillstream.operators.rows import union_all
from tillstream.session import get_shared_dir, new_work_dir
from tillstream.sources.storage import scratch_folder

MAX_SHARD_BYTES = 16 * 2**20

_HASH_BITS = 60
_BITS_PER_PASS = 10


def plan_buckets(
    docs_df: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``depth``, ``prefix``, ``shard_bytes`` and ``shard_rows`` for each non-empty bucket.

    Each pass resolves the next 10 hash bits of the buckets that are still oversized.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    spark = docs_df.sparkSession
    with scratch_folder(spark, get_shared_dir(spark)) as scratch_dir:
        pending_df, final_dfs = (
            materialize(docs_df.select(_hash(keys), _text_size_bytes()), scratch_dir),
            [],
        )
        for depth in range(0, _HASH_BITS, _BITS_PER_PASS):
            buckets_df = materialize(
                _split_buckets(pending_df, depth, max_bytes), scratch_dir
            )
            max_depth = depth + _BITS_PER_PASS
            final_dfs.append(buckets_df.filter(~col("must_split")).drop("must_split"))
            oversized_df = buckets_df.filter(
                col("must_split") & (col("depth") == max_depth)
            )
            if oversized_df.isEmpty():
                break
            in_bucket = _hash_prefix(col("hash"), lit(max_depth)) == col("prefix")
            pending_df = pending_df.join(
                broadcast_if_small(oversized_df), in_bucket, "left_semi"
            )
        return materialize(union_all(final_dfs), new_work_dir(spark, "buckets"))


def build_bucket_directory(buckets_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the buckets keyed by ``slot`` (the leading hash bits), and the slot width in bits.

    A bucket with a shorter prefix spans multiple slots. The directory is capped at four slots per
    bucket so that a single deep bucket cannot inflate it. Deeper buckets share the slot that matches
    their leading bits.
    """
    num_buckets, max_depth = buckets_df.agg(count("*"), F.max("depth")).first()
    slot_bits = min(max_depth or 0, num_buckets.bit_length() + 1)
    suffix_bits = _HASH_BITS - col("depth")
    min_hash = call_function("shiftleft", col("prefix"), suffix_bits)
    max_hash = call_function("shiftleft", col("prefix") + 1, suffix_bits) - 1
    slots = sequence(
        _hash_prefix(min_hash, lit(slot_bits)), _hash_prefix(max_hash, lit(slot_bits))
    )
    return buckets_df.withColumn("slot", explode(slots)), slot_bits


def assign_shards(
    docs_df: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's UTF-8 text size (``n_bytes``) and its ``shard``, named after the hash prefix.

    Also adds the shard's ``depth``, ``shard_bytes``, ``shard_rows`` and ``oversized``. Rows with
    equal ``keys``, including nulls, always share a shard. If a single key exceeds ``max_bytes``,
    for example with one very long text, it gets a dedicated shard; only these shards are oversized.
    Null and empty texts count as zero bytes. Existing columns with the same names are overwritten,
    and empty input returns an empty result.
    """
    return _join_to_buckets(
        docs_df, plan_buckets(docs_df, max_bytes, keys), max_bytes, keys
    )


def write_shards(
    docs_df: DataFrame,
    path: str,
    max_bytes: int = MAX_SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write the output of :func:`assign_shards` to the new directory ``path`` and read it back.

    ``shards`` is partitioned by shard, with one Parquet file per partition. ``buckets`` is the shard
    manifest and is written last.
    """
    buckets_df = plan_buckets(docs_df, max_bytes, keys)
    assigned_df = _join_to_buckets(docs_df, buckets_df, max_bytes, keys)
    writer = assigned_df.repartition("shard").write.partitionBy("shard")
    writer.parquet(f"{path}/shards", compression="zstd")
    buckets_df.withColumn("shard", _shard_name()).write.parquet(f"{path}/buckets")
    return docs_df.sparkSession.read.schema(assigned_df.schema).parquet(
        f"{path}/shards"
    )


def _split_buckets(df: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Return the buckets created by one pass starting at ``depth``, each with a ``must_split`` flag."""

    def needs_split(total_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (total_bytes > max_bytes) & (min_hash != max_hash)

    agg_funcs = {
        "shard_bytes": F.sum,
        "shard_rows": F.sum,
        "lowest": F.min,
        "highest": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    max_depth = depth + _BITS_PER_PASS
    depths = sequence(lit(depth + 1 if depth else 0), lit(max_depth))
    prefix_stats_df = (
        df.select("n_bytes", lit(1), "hash", "hash")
        .toDF(*agg_funcs)
        .groupBy(_hash_prefix(col("lowest"), lit(max_depth)))
        .agg(*agg_exprs)
        .withColumn("depth", explode(depths))
        .groupBy("depth", _hash_prefix(col("lowest"), col("depth")).alias("prefix"))
        .agg(*agg_exprs)
    )
    stat_cols = "shard_bytes", "lowest", "highest"
    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_was_split = needs_split(
        *(agg_funcs[name](name).over(sibling_window) for name in stat_cols)
    )
    return (
        prefix_stats_df.withColumn("arises", parent_was_split | (col("depth") == 0))
        .filter("arises")
        .withColumn("must_split", needs_split(*map(col, stat_cols)))
        .drop("arises", "lowest", "highest")
    )


def _join_to_buckets(
    docs_df: DataFrame, buckets_df: DataFrame, max_bytes: int, keys: Sequence[str]
) -> DataFrame:
    directory_df, slot_bits = build_bucket_directory(buckets_df)
    in_slot = _hash_prefix(col("hash"), lit(slot_bits)) == col("slot")
    in_bucket = _hash_prefix(col("hash"), col("depth")) == col("prefix")
    hashed_df = docs_df.select(
        struct("*").alias("row"), _hash(keys), _text_size_bytes()
    )
    added_cols = {
        name: col(name) for name in ("n_bytes", "depth", "shard_bytes", "shard_rows")
    }
    added_cols |= {"oversized": col("shard_bytes") > max_bytes, "shard": _shard_name()}
    return unpack_row_struct(
        hashed_df.join(broadcast_if_small(directory_df), in_slot & in_bucket),
        added_cols,
    )


def _hash(keys: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 64 - _HASH_BITS).alias("hash")


def _text_size_bytes() -> Column:
    return zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes")


def _hash_prefix(hash_col: Column, num_bits: Column) -> Column:
    return call_function("shiftright", hash_col, _HASH_BITS - num_bits)


def _shard_name() -> Column:
    return concat(lit("b"), lpad(F.bin("prefix"), col("depth"), lit("0")))
