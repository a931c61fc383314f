import random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, collect_rows
from tillstream.llm.top_k import quantize, top_k


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    return df.withColumns(
        dict.fromkeys(["score", "rank", "row", "floor"], lit("in the way"))
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scores[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(("largest", "k"), [(1, 7), (300, 5), (10**8, 1), (300, 500)])
def test_top_k_matches_brute_force_across_tiles_ties_and_score_ranges(
    spark, largest, k
):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(6)]) for n in range(-50, 150)
    ]
    rows += [(n, rows[0][1]) for n in range(150, 250)]
    actual_df = top_k(
        make_vectors_df(spark, rows[::4]),
        make_vectors_df(spark, rows),
        k,
        block_rows=40,
    )
    assert_same_rows(actual_df, list(brute_force_top_k(rows[::4], rows, k)))


def test_top_k_handles_invalid_short_and_duplicate_vectors(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [0, 0, 0]), (5, [-1, -1, -1])]
    ignored_rows = [
        (None, [9, 9, 9]),
        (6, None),
        (7, [9, None, 9]),
        (1, [1, 2, 3]),
        (2, [6, 6]),
    ]
    df = make_vectors_df(spark, valid_rows + ignored_rows)
    assert_same_rows(
        top_k(df, df, 3, block_rows=1),
        list(brute_force_top_k(valid_rows, valid_rows, 3)),
    )


def test_top_k_handles_empty_inputs_zero_vectors_and_self_matches(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [2])])
    for queries, candidates in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert top_k(queries, candidates, 3).count() == 0
    assert collect_rows(top_k(single_df, single_df, 3, exclude_self=False)) == [
        (1, 1, 1, 4)
    ]
    assert collect_rows(top_k(make_vectors_df(spark, [(0, [0])]), single_df, 3)) == [
        (0, 1, 1, 0)
    ]


def test_top_k_raises_when_scores_could_overflow(spark):
    overflow_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_k(overflow_df, overflow_df, 1)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    components = [0.5, -0.001, float("nan"), float("inf"), float("-inf"), None]
    df = spark.createDataFrame([(components,), (None,)], "embedding array<float>")
    expected = [([128, -1, None, None, None, None],), (None,)]
    assert collect_rows(df.select(quantize(col("embedding"), 256))) == expected
