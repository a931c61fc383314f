import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, octet_length, xxhash64, zeroifnull

from tests.llm.corpus import make_edge_case_rows, documents
from tests.support import assert_same_rows, collect_rows
from tillstream.llm.sharding import (
    assign_shards,
    build_bucket_directory,
    plan_buckets,
    write_shards,
)


def make_sized_rows(count):
    return [(doc_id, "é" * (doc_id * 37 % 50)) for doc_id in range(count)]


def compute_expected_shards(rows, max_bytes, prefix=""):
    """Return the expected shard, shard size and oversized flag per ``(doc_id, n_bytes, bits)`` row."""
    total = sum(size for _, size, _ in rows)
    if total <= max_bytes or len({bits for _, _, bits in rows}) == 1:
        return [
            (doc_id, size, f"b{prefix}", total, total > max_bytes)
            for doc_id, size, _ in rows
        ]
    rows_by_bit = {
        bit: [row for row in rows if row[2][len(prefix)] == bit] for bit in "01"
    }
    return [
        row
        for bit in rows_by_bit
        for row in compute_expected_shards(rows_by_bit[bit], max_bytes, prefix + bit)
    ]


@pytest.mark.parametrize("max_bytes", [100, 5000, 10**9])
def test_only_oversized_buckets_are_split(spark, max_bytes):
    hot_key_rows = [(77_777, "the same row")] * 700
    docs = documents(
        spark, make_sized_rows(1500) + make_edge_case_rows() + hot_key_rows
    )
    hash_bits = lpad(F.bin(xxhash64("doc_id")), 64, "0")
    rows = collect_rows(
        docs.select("doc_id", zeroifnull(octet_length("text")), hash_bits)
    )

    assigned_df = assign_shards(docs, max_bytes)
    actual_df = assigned_df.select(
        "doc_id", "n_bytes", "shard", "shard_bytes", "oversized"
    )
    assert_same_rows(actual_df, compute_expected_shards(rows, max_bytes))


def test_corpus_growth_only_splits_existing_shards(spark):
    before, after = (
        dict(
            collect_rows(
                assign_shards(documents(spark, make_sized_rows(count)), 2000),
                "doc_id",
                "shard",
            )
        )
        for count in (300, 500)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_directory_size_stays_bounded_with_deep_bucket(spark):
    buckets = plan_buckets(
        documents(spark, [*make_sized_rows(3000), (-1, "x" * 10**6)]), 500_000
    )
    directory, directory_bits = build_bucket_directory(buckets)
    assert directory_bits < buckets.agg(F.max("depth")).first()[0]
    assert directory.count() <= 5 * buckets.count()


def test_writes_one_file_per_shard_and_preserves_input_columns(spark, tmp_path):
    docs = documents(
        spark,
        make_sized_rows(200) + make_edge_case_rows(),
        "hash",
        "row",
        "slot",
        "shard",
    )
    stored_df = write_shards(docs, str(tmp_path / "store"), 4000)
    assert_same_rows(stored_df.select(docs.drop("shard").columns), docs.drop("shard"))

    partition_dirs = [
        path.parent.name for path in tmp_path.glob("store/shards/*/*.parquet")
    ]
    shard_names = collect_rows(
        spark.read.parquet(str(tmp_path / "store/buckets")), "shard"
    )
    assert len(partition_dirs) > 2 and sorted(partition_dirs) == sorted(
        f"shard={name}" for (name,) in shard_names
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "store")).count() == 0
