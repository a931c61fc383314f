"""Score document quality with a text classifier and hierarchical site priors.

The classifier predicts the probability that each text is high quality. These scores are averaged
per host and per path within a host. Each mean is shrunk toward its parent level, with stronger
shrinkage when it has few documents or the corpus has low between-site variance. The site's
posterior then replaces the corpus-wide prior in the document's odds.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_parse_url,
)

from tillstream.llm import arrays
from tillstream.llm.frames import sample_labelled_documents, materialize, select_texts
from tillstream.llm.logistic import LogisticModel, fit_logistic
from tillstream.operators.joins import lookup_join
from tillstream.session import new_work_dir

_STOPS, _OUTCRIES = ".,;:", "!?"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(f"{_STOPS}{_OUTCRIES}'\"-()")))
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _STOPS,
    _OUTCRIES,
    _SYMBOLS,
    "\n",
)
_FEATURE_COUNT = len(_CHARACTER_CLASSES) + 5
_SHORT_WORD_BYTES = 3
_DEFAULT_QUALITY_PRIOR = 0.9
# Lower and upper bounds on the parent level's prior weight, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e15


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class ratios, word lengths and lexical diversity."""
    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in arrays.split_by_offsets(*arrays.flatten_bytes(texts))
        ]
    )
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    char_ratios = [
        histograms[:, list(chars.encode())].sum(axis=1) / n_bytes
        for chars in _CHARACTER_CLASSES
    ]

    words, offsets = arrays.split_words(texts, arrays.WHITESPACE)
    word_ids = words.indices.to_numpy()
    word_lengths = pc.binary_length(words.dictionary).to_numpy()[word_ids]
    n_words = np.maximum(np.diff(offsets), 1)
    word_ids_by_text = arrays.split_by_offsets(word_ids, offsets)
    short_ratio = (
        arrays.sum_segments(word_lengths <= _SHORT_WORD_BYTES, offsets) / n_words
    )
    repeat_ratio = [
        np.count_nonzero(ids[1:] == ids[:-1]) for ids in word_ids_by_text
    ] / n_words
    distinct_ratio = [
        np.count_nonzero(np.diff(np.sort(ids))) + 1 for ids in word_ids_by_text
    ] / n_words
    log_mean_length = np.log1p(arrays.sum_segments(word_lengths, offsets) / n_words)
    return np.column_stack(
        [
            *np.sqrt(char_ratios),
            short_ratio,
            repeat_ratio,
            distinct_ratio,
            log_mean_length,
            np.log(n_words),
        ]
    )


def train_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 50_000
) -> LogisticModel:
    """Train a classifier for the ``quality`` label (1 is good) on up to ``max_examples`` documents.

    Null and conflicting labels are ignored. With no usable labels, every text is predicted good.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            features = arrays.stack_to_list_array(extract_text_features(batch["text"]))
            yield pa.record_batch({"features": features, "label": batch["label"]})

    sample_df = sample_labelled_documents(docs_df, labels_df, "quality", max_examples)
    examples_df = sample_df.mapInArrow(featurize, "features array<double>, label int")
    return fit_logistic(
        examples_df, _FEATURE_COUNT, max_examples, _DEFAULT_QUALITY_PRIOR
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and first path directory, or nulls if it is invalid."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs_df: DataFrame,
    model: LogisticModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row of ``docs_df`` and set ``keep`` to ``score >= threshold``.

    Also returns ``doc_id``, ``host``, ``path``, the classifier's ``text_score``, and the posteriors
    ``host_prior`` and ``path_prior``. The posteriors are leave-one-out estimates, so the only
    document on a host keeps its text score.

    Null text is treated as empty, and long texts are not truncated. A null host or path falls back
    to the parent level's prior. Duplicates and rows with a null ``doc_id`` are each counted and
    scored. Other columns are ignored, and empty input returns an empty result.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            scores = model.probability(extract_text_features(batch["text"]))
            yield batch.drop_columns("text").append_column(
                "text_score", pa.array(scores)
            )

    texts_df = select_texts(
        docs_df, host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    schema = "doc_id bigint, host string, path string, text_score double"
    scored_df = with_site_posteriors(texts_df.mapInArrow(classify, schema))
    return scored_df.withColumn("keep", col("score") >= threshold)


def with_site_posteriors(text_scores_df: DataFrame) -> DataFrame:
    """Add ``host_prior``, ``path_prior`` and ``score`` from ``host``, ``path`` and ``text_score``."""
    work_dir = new_work_dir(text_scores_df.sparkSession, "quality")
    text_score = col("text_score")
    result_df = text_scores_df = materialize(text_scores_df, work_dir)
    corpus_mean = text_scores_df.agg(avg(text_score)).first()[0] or 0.0

    prior = lit(corpus_mean)
    for prior_col, keys in (("host_prior", ["host"]), ("path_prior", ["host", "path"])):
        site_stats_df = materialize(
            _aggregate_site_stats(result_df.withColumn("above", prior), keys), work_dir
        )
        weight = _estimate_prior_weight(site_stats_df)
        posterior = (col("total") - text_score + weight * prior) / (
            col("documents") - 1 + weight
        )
        joined_df = lookup_join(
            result_df, site_stats_df.select(*keys, "total", "documents"), keys, "left"
        )
        result_df = joined_df.select(
            *result_df.columns, coalesce(posterior, prior).alias(prior_col)
        )
        prior = col(prior_col)

    log_odds = _logit(text_score) + _logit(prior) - _logit(lit(corpus_mean))
    return result_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def _aggregate_site_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    residual = col("text_score") - col("above")
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("documents"),
            F.sum("text_score").alias("total"),
            F.sum(residual).alias("excess"),
            F.sum(residual * residual).alias("squares"),
        )
    )


def _estimate_prior_weight(site_stats_df: DataFrame) -> float:
    """Estimate the parent level's prior weight, in documents, by the method of moments.

    In a beta-binomial model with this weight, the intraclass correlation within a site is
    ``1 / (weight + 1)``. Sites are weighted by document count rather than pair count.
    """
    cross_products = (col("excess") ** 2 - col("squares")) / (col("documents") - 1)
    correlation_expr = try_divide(F.sum(cross_products), F.sum("squares"))
    correlation = (
        site_stats_df.filter(col("documents") > 1).agg(correlation_expr).first()[0]
        or 0.0
    )
    return max(1 / max(correlation, 1 / _STRONGEST_PRIOR) - 1, _WEAKEST_PRIOR)


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-12)), lit(1 - 1e-12))
    return log(clipped) - log1p(-clipped)
