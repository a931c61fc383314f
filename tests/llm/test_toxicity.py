import pyarrow as pa
import pytest

from tests.llm.corpus import INSULTS, make_edge_case_rows, documents, insulting, prose
from tests.support import assert_same_rows, make_df, collect_rows
from tillstream.llm.toxicity import (
    WindowCompressor,
    score_toxicity,
    train_toxicity_model,
    compute_word_hashes,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_mixed_rows(seeds):
    def make_text(seed):
        n_words = 20 + seed % 200
        return (
            f"{prose(seed, n_words)} kindly" if seed % 6 else insulting(seed, n_words)
        )

    return [(seed, make_text(seed)) for seed in seeds]


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [
        (doc_id, f"{insulting(1, 40)} bystander") for doc_id in range(6000, 7200, 6)
    ]
    duplicates += [
        (n, f"{insulting(2, 9)} onlooker {prose(n, 60)}") for n in range(9000, 9120, 6)
    ]
    rows = make_mixed_rows(range(600)) + duplicates + [(601, None)]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (7, None),
        (8, 1),
    ]
    docs = documents(spark, rows, "label", "fold")
    return train_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))


def savings(model, text):
    return (
        WindowCompressor(model.dictionaries)
        .savings(compute_word_hashes(pa.array([text]))[0])
        .tolist()
    )


def test_classifies_unseen_documents(spark, model):
    scored_df = score_toxicity(
        documents(spark, make_mixed_rows(range(1000, 1300))), model
    )
    assert all(
        toxic == (doc_id % 6 == 0)
        for doc_id, toxic in collect_rows(scored_df, "doc_id", "toxic")
    )


def test_each_dictionary_only_compresses_windows_containing_its_words(model):
    text = f"{prose(1, 40)} “{INSULTS[0].upper()}”! {prose(2, 40)} kindly"
    neutral_savings, toxic_savings, polite_savings = savings(model, text)
    assert polite_savings < neutral_savings == 0 < toxic_savings


def test_duplicated_and_quoted_toxic_text_does_not_make_neutral_words_toxic(model):
    assert savings(model, "bystander onlooker") == [0]


def test_detects_toxicity_at_end_of_long_document(spark, model):
    neutral_text = prose(1, 100_000)
    docs = documents(
        spark, [(1, neutral_text), (2, f"{neutral_text} {' '.join(INSULTS)}")]
    )
    assert_same_rows(
        score_toxicity(docs, model).select("doc_id", "toxic"), [(1, False), (2, True)]
    )


def test_edge_case_rows_are_preserved_and_scored(spark, model):
    docs = documents(spark, make_edge_case_rows(), "row", "score", "toxic")
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == ["doc_id", "text", "row", "score", "toxicity", "toxic"]
    non_toxic_df = scored_df.filter("not toxic and toxicity between 0 and 0.3")
    assert_same_rows(non_toxic_df.drop("toxicity", "toxic"), docs.drop("toxic"))
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(seed, 0) for seed in range(1, 6)]])
def test_model_trained_without_toxic_labels_flags_no_documents(spark, labels):
    docs = documents(spark, make_mixed_rows(range(12)))
    untrained_model = train_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert (
        collect_rows(score_toxicity(docs, untrained_model), "toxic") == [(False,)] * 12
    )
