import math
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import make_edge_case_rows, documents, junk, prose
from tests.support import make_df, collect_rows
from tillstream.llm.quality import (
    score_quality,
    parse_host_and_path,
    train_quality_model,
    with_site_posteriors,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
EVIDENCE_SCHEMA = "doc_id bigint, host string, path string, text_score double"


def make_mixed_rows(seeds):
    return [
        (seed, (prose if seed % 5 else junk)(seed, 30 + seed % 90)) for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(seed, int(seed % 5 > 0)) for seed in range(200)]
    invalid_labels = [(None, 1), (3, None), (4, 0), (6, 7), (9999, 1)]
    docs = documents(spark, make_mixed_rows(range(200)), "label", "features")
    return train_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, labels + invalid_labels), max_examples=150
    )


def collect_posteriors(spark, rows):
    scored_rows = (
        with_site_posteriors(make_df(spark, EVIDENCE_SCHEMA, rows))
        .toArrow()
        .to_pylist()
    )
    return {row["doc_id"]: row for row in scored_rows}


def test_classifies_unseen_documents_correctly(spark, model):
    docs = documents(spark, make_mixed_rows(range(1000, 1200)))
    scored_df = score_quality(docs, model, col("doc_id") % 7, col("doc_id") % 3)
    assert all(
        keep == (doc_id % 5 > 0)
        for doc_id, keep in collect_rows(scored_df, "doc_id", "keep")
    )


def test_ambiguous_text_follows_site_prior_weighted_by_site_size(spark):
    sites = [("good", "a", 0.95, 60), ("good", "ads", 0.05, 20), ("bad", "a", 0.05, 60)]
    sites += [("tiny", "a", 0.05, 1), ("other", "a", 0.95, 20)]
    evidence_rows = [
        (None, host, path, score)
        for host, path, score, size in sites
        for _ in range(size)
    ]
    site_keys = [
        *(site[:2] for site in sites[:4]),
        ("alone", "a"),
        (None, "a"),
        ("bad", None),
    ]
    rows = collect_posteriors(
        spark,
        evidence_rows + [(n, *site_key, 0.5) for n, site_key in enumerate(site_keys)],
    )
    good_host, bad_path, bad_host, tiny_host, unseen_host, null_host, null_path = (
        rows[n]["score"] for n in range(7)
    )

    assert bad_host < tiny_host < 0.5 < good_host and bad_path < 0.5
    assert unseen_host == pytest.approx(0.5) == null_host
    assert rows[6]["path_prior"] == rows[6]["host_prior"] and null_path < 0.5


@pytest.mark.parametrize("weight", [4, 20])
def test_prior_strength_is_estimated_from_corpus(spark, weight):
    rng = random.Random(weight)
    host_rates = [rng.betavariate(0.7 * weight, 0.3 * weight) for _ in range(400)]
    rows = [
        (None, str(host), None, float(rng.random() < rate))
        for host, rate in enumerate(host_rates)
        for _ in range(30)
    ]
    bad_host_row = collect_posteriors(spark, rows + [(0, "all bad", None, 0.0)] * 11)[0]
    assert bad_host_row["host_prior"] == pytest.approx(
        0.7 * weight / (weight + 10), abs=0.04
    )


def test_edge_case_rows_get_valid_scores(spark, model):
    docs = documents(
        spark, make_edge_case_rows(), "score", "keep", "host", "total", "above"
    )
    scored_df = score_quality(docs, model, col("doc_id") % 2, lit(None))
    scores = [score for (score,) in collect_rows(scored_df, "score")]
    assert len(scores) == len(make_edge_case_rows())
    assert all(math.isfinite(score) and 0 <= score <= 1 for score in scores)


def test_untrained_model_keeps_all_rows_and_handles_empty_input(spark):
    docs = documents(spark, make_mixed_rows(range(10)))
    site = lit("site")
    untrained_model = train_quality_model(docs, make_df(spark, LABELS_SCHEMA, []))
    assert (
        collect_rows(score_quality(docs, untrained_model, site, site), "keep")
        == [(True,)] * 10
    )
    assert score_quality(documents(spark, []), untrained_model, site, site).count() == 0


def test_parses_host_and_top_level_directory_from_url(spark):
    urls = [
        "https://WWW.Example.org/blog/a/1?x=/y/",
        "http://m.example.org/1.html",
        "no url",
        None,
    ]
    sites_df = make_df(spark, "url string", [(url,) for url in urls]).select(
        *parse_host_and_path(col("url"))
    )
    expected = [
        ("example.org", "blog"),
        ("m.example.org", ""),
        (None, None),
        (None, None),
    ]
    assert collect_rows(sites_df) == expected
