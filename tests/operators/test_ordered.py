import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, spark_partition_id

from tests.support import assert_same_rows, ts_at, make_df, collect_rows
from tillstream.operators.ordered import (
    fold_preceding,
    following,
    max_before,
    ordered_scan,
    previous,
    sum_before,
)
from tillstream.session import settings_applied

SCHEMA = "key string, ts timestamp, text string, seq bigint, value bigint"


def scan(df, keys):
    value = col("value")
    return ordered_scan(
        df,
        keys,
        ["ts", "text", "seq"],
        last=previous(value),
        next=following(value),
        most=max_before(value),
        total=sum_before(value),
    )


def compute_expected_scan(rows, key_fn):
    def sort_key(row):
        _, ts, text, seq, _ = row
        return key_fn(row), ts, text is not None, (text or "").encode(), seq

    results = []
    for _, group in groupby(sorted(rows, key=sort_key), key_fn):
        group = list(group)
        for index, row in enumerate(group):
            before = [other[-1] for other in group[:index] if other[-1] is not None]
            after = (other[-1] for other in group[index + 1 :] if other[-1] is not None)
            last = before[-1] if before else None
            results.append(
                (*row, last, next(after, None), max(before, default=None), sum(before))
            )
    return results


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
@pytest.mark.parametrize("count", [0, 1, 1500])
def test_ordered_scan_matches_sequential_scan_per_key(spark, keys, count):
    rng = random.Random(count)
    rows = [
        (
            rng.choice(["busy", "busy", "also busy", f"quiet {rng.randrange(100)}"]),
            ts_at(rng.choice([-(10**10), 0, 0, 0, 1e-6, rng.randrange(50)])),
            rng.choice([None, "", "a", "a ", "ab", "～", "\U0001f600"]),
            seq - count // 2,
            # Mostly null, so that values must propagate across entire chunks.
            rng.randrange(-9, 99) if rng.random() < 0.03 else None,
        )
        for seq in range(count)
    ]
    expected = compute_expected_scan(rows, lambda row: row[0] if keys else "")
    assert_same_rows(scan(make_df(spark, SCHEMA, rows).repartition(5), keys), expected)


def test_ordered_scan_distributes_hot_key_with_tied_timestamps_across_partitions(spark):
    hot_key_df = make_df(
        spark, SCHEMA, [("only", ts_at(0), "", seq, 1) for seq in range(8000)]
    )
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        by_partition = scan(hot_key_df, ["key"]).groupBy(spark_partition_id())
        partition_sizes = collect_rows(
            by_partition.agg(F.count("last").alias("size")), "size"
        )
    assert max(partition_sizes) < (8000 / 3,)


@pytest.mark.parametrize("length", [1, 32, 33, 1100])
def test_fold_preceding_preserves_order_across_levels(spark, length):
    steps = [chr(ord("a") + number % 23) for number in range(length)]
    rows = [(key, number, step) for key in (1, 2) for number, step in enumerate(steps)]
    folded_df = fold_preceding(
        make_df(spark, "key int, number bigint, step string", rows),
        ["key"],
        lambda acc, x: concat(acc, x),
    )
    assert_same_rows(
        folded_df, [(*row, "".join(steps[: row[1]]) or None) for row in rows]
    )
