import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import make_edge_case_rows, documents, prose
from tests.support import make_df, collect_rows
from tillstream.llm.fingerprints import (
    compare_versions,
    fingerprint_documents,
    merge_by_key,
    merge_sketches,
    compute_sketch,
)

PAIRS_SCHEMA = "text string, other string"


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


@pytest.mark.parametrize(("n_words", "error"), [(100, 1e-9), (4000, 0.1)])
def test_estimates_are_within_tolerance_and_exact_for_short_texts(
    spark, n_words, error
):
    words = prose(1, 2 * n_words).split()
    offsets = [0, n_words // 10, n_words // 2, n_words]
    pairs = [
        (" ".join(words[:n_words]), " ".join(words[i : i + n_words + 9]))
        for i in offsets
    ]
    compared_df = compare_versions(
        make_df(spark, PAIRS_SCHEMA, pairs), ["other"], k=256
    )

    for row in compared_df.toArrow().to_pylist():
        left = shingles(row["text"])
        right = shingles(row["other"])
        n_shared = len(left & right)
        assert row["near_other"] == pytest.approx(
            n_shared / len(left | right), abs=error
        )
        assert row["within_other"] == pytest.approx(n_shared / len(left), abs=error)
        assert row["n_shingles"] == pytest.approx(len(left), rel=2 * error)


def test_compares_empty_identical_and_very_different_length_texts(spark):
    short_text = prose(1, 6)
    long_text = prose(2, 50_000)
    pairs = [
        (None, " "),
        ("", short_text),
        (short_text, None),
        (long_text, long_text),
        (short_text, long_text),
    ]
    docs = make_df(spark, PAIRS_SCHEMA, pairs).withColumns(
        {"near_other": lit("old"), "row": lit(7)}
    )
    compared_df = compare_versions(docs, ["other"], k=16)
    is_equal = col("fingerprint") == col("other_fingerprint")
    assert collect_rows(
        compared_df.select("row", "near_other", "within_other", is_equal)
    ) == [
        (7, 1.0, 1.0, True),
        (7, 0.0, 1.0, False),
        (7, 0.0, 0.0, False),
        (7, 1.0, 1.0, True),
        (7, 0.0, None, False),
    ]


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = prose(1, 3000).split()
    chunks = [("book", " ".join(words[i : i + 104])) for i in range(0, 3000, 100)]
    books_df = make_df(
        spark,
        "key string, text string",
        [*chunks, (None, " ".join(words)), ("x", None)],
    )
    sketches_df = books_df.withColumn(
        "sketch", compute_sketch(col("text"))
    ).repartition(4)
    by_key = dict(collect_rows(merge_by_key(sketches_df, ["key"])))
    assert (
        by_key["book"] == by_key[None]
        and len(by_key[None]) == 128
        and by_key["x"] == []
    )

    halves_df = make_df(
        spark, PAIRS_SCHEMA, [(" ".join(words[:1504]), " ".join(words[1500:]))]
    )
    merged_sketch = merge_sketches(
        compute_sketch(col("text")), compute_sketch(col("other"))
    )
    assert collect_rows(halves_df.select(merged_sketch)) == [(by_key[None],)]


def test_sketches_edge_case_rows_without_python_udfs(spark, capsys):
    sketches_df = fingerprint_documents(
        documents(spark, make_edge_case_rows(), "sketch", "n_shingles")
    )
    sizes = [
        (doc_id, len(sketch))
        for doc_id, sketch in collect_rows(sketches_df, "doc_id", "sketch")
    ]
    expected = [
        (doc_id, min(len(shingles(text)), 128))
        for doc_id, text in make_edge_case_rows()
    ]
    assert sorted(sizes, key=str) == sorted(expected, key=str)
    assert fingerprint_documents(documents(spark, [])).count() == 0

    sketches_df.explain()
    assert "Python" not in capsys.readouterr().out
