"""Classify text as toxic or ordinary by which of two zstandard dictionaries compresses it better.

Toxic text consists mostly of ordinary words, so zstandard's built-in trainer, which keeps the most
frequent strings, builds nearly the same dictionary for both classes. Here each dictionary instead
holds the discriminative words of its class, followed by the words common to both. Words are
compressed as fixed-width hashes, so a match is always a whole word rather than a substring. The
bytes that the toxic dictionary saves per window are calibrated to a probability on out-of-fold
documents.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.llm import arrays
from tillstream.llm.fingerprints import compute_sketch
from tillstream.llm.frames import (
    sample_labelled_documents,
    materialize,
    unpack_row_struct,
    sanitized_text,
)
from tillstream.llm.logistic import LogisticModel, fit_logistic
from tillstream.operators.ranking import top_n_per_group
from tillstream.session import get_shared_dir
from tillstream.sources.storage import scratch_folder

_NUM_FOLDS = 4
_SHARED_WORDS = 256
_MIN_LIFT = 10
_TOP_WORDS_PER_EXAMPLE = 3
_WINDOWS_PER_PASSAGE = 4
_FEATURE_COUNT = 4
_DEFAULT_TOXICITY_PRIOR = 0.1
# Without compressible padding, zstandard would store a window raw and hide a single match.
_PADDING_BYTES = bytes(24)
_ZSTD_MATCH_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 2,
    "hash_log": 16,
    "chain_log": 15,
    "window_log": 17,
}


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw contents of both dictionaries and the number of words per compression window."""

    ordinary: bytes
    toxic: bytes
    window_words: int


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    calibration: LogisticModel


class WindowCompressor:
    """Compresses every window of a text with both dictionaries."""

    def __init__(self, dictionaries: CompressionDictionaries):
        self._window_words = dictionaries.window_words
        self._ordinary = _build_compressor(dictionaries.ordinary).compress
        self._toxic = _build_compressor(dictionaries.toxic).compress

    def savings(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the ordinary one."""
        starts = range(0, max(len(hashes), 1), self._window_words)
        windows = (
            _PADDING_BYTES + hashes[i : i + starts.step].tobytes() + _PADDING_BYTES
            for i in starts
        )
        return np.array(
            [
                len(self._ordinary(window)) - len(self._toxic(window))
                for window in windows
            ]
        )

    def features(self, hashes: np.ndarray) -> np.ndarray:
        """Return the log-scaled maximum window and passage gains and mean gain and loss per window.

        Totals are avoided because spurious matches would add up until any long text looked toxic.
        """
        savings = self.savings(hashes)
        gains = np.maximum(savings, 0)
        losses = np.maximum(-savings, 0)
        max_passage_gain = np.convolve(gains, np.ones(_WINDOWS_PER_PASSAGE)).max()
        num_windows = max(len(hashes), 1) / self._window_words
        return np.log1p(
            [
                gains.max(),
                max_passage_gain,
                gains.sum() / num_windows,
                losses.sum() / num_windows,
            ]
        )


def compute_word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Return a 64-bit hash per word for each text, ignoring case and surrounding punctuation."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts), arrays.NOT_ALPHANUMERIC)
    vocabulary = pc.utf8_lower(words.dictionary.cast(pa.large_string()))
    hashes = arrays.hash_words(pc.utf8_trim(vocabulary, "¡¿«»‘’‚“”„…–—\xa0"))
    return arrays.split_by_offsets(hashes[words.indices.to_numpy()], offsets)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    dictionary_words: int = 2048,
    window_words: int = 32,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from at most ``max_examples`` labelled documents.

    Each dictionary gets at most ``dictionary_words`` class-specific words. Null and conflicting
    labels are ignored, and duplicates count once. Without labels, the model flags no text as toxic.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, get_shared_dir(spark)) as scratch_dir:
        examples = materialize(
            _deduplicate_and_assign_folds(
                sample_labelled_documents(docs, labels, "toxic", max_examples)
            ),
            scratch_dir,
        )
        dictionaries = _train_dictionaries(
            examples, dictionary_words, window_words, scratch_dir
        )
        *fold_dictionaries, final_dictionaries = dictionaries

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            compressors = list(map(WindowCompressor, fold_dictionaries))
            for batch in arrays.slice_text_batches(batches):
                hashed_texts = zip(
                    batch["fold"].to_pylist(),
                    compute_word_hashes(batch["text"]),
                    strict=True,
                )
                features = [
                    compressors[fold].features(hashes) for fold, hashes in hashed_texts
                ]
                yield pa.record_batch(
                    {
                        "features": arrays.stack_to_list_array(features),
                        "label": batch["label"],
                    }
                )

        out_of_fold_df = examples.mapInArrow(
            extract_features, "features array<double>, label int"
        )
        calibration = fit_logistic(
            out_of_fold_df, _FEATURE_COUNT, max_examples, _DEFAULT_TOXICITY_PRIOR
        )
    return ToxicityModel(final_dictionaries, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a text-only ``toxicity`` probability and a ``toxic`` flag (``toxicity >= threshold``).

    Long texts are scored window by window without truncation. Null or empty text is scored as
    having zero savings. All rows are kept, including those with nulls and duplicates. Existing
    columns with these names are replaced, and an empty input gives an empty result.
    """

    @arrow_udf("double")
    def toxicity(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = WindowCompressor(model.dictionaries)
        for texts in text_arrays:
            batches = arrays.slice_text_batches([pa.record_batch({"text": texts})])
            hashed_texts = (
                hashes
                for batch in batches
                for hashes in compute_word_hashes(batch["text"])
            )
            features = np.reshape(
                list(map(compressor.features, hashed_texts)), (-1, _FEATURE_COUNT)
            )
            yield pa.array(model.calibration.probability(features))

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on its result.
    toxicity_udf = toxicity.asNondeterministic()
    scored = docs.select(
        struct("*").alias("row"), toxicity_udf(sanitized_text()).alias("score")
    )
    return unpack_row_struct(
        scored, {"toxicity": col("score"), "toxic": col("score") >= threshold}
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**_ZSTD_MATCH_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING_BYTES + content + _PADDING_BYTES,
        dict_type=zstandard.DICT_TYPE_RAWCONTENT,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _deduplicate_and_assign_folds(sample: DataFrame) -> DataFrame:
    """Keep one example per near-duplicate group, to avoid inflated word counts, and add a fold."""
    return (
        sample.groupBy("label", compute_sketch(col("text"), k=2).alias("family"))
        .agg(F.min("text").alias("text"))
        .select(
            "label",
            "text",
            pmod(F.hash(get("family", 0)), lit(_NUM_FOLDS)).alias("fold"),
        )
    )


def _train_dictionaries(
    examples: DataFrame, max_class_words: int, window_words: int, scratch_dir: str
) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all folds.

    A class-specific word is kept only if it is among the top-ranked words of some example. This
    drops words that merely co-occur with stronger ones, as in many variants of one toxic text.
    """
    ranked = materialize(_rank_words(examples, max_class_words), scratch_dir)
    example_class = when(col("label") == 1, "toxic").otherwise("ordinary")
    occurrences = _explode_distinct_words(examples).join(broadcast(ranked), "word")
    occurrences = occurrences.filter(
        (col("kind") == example_class) & (col("fold") != col("without"))
    )
    top_words = top_n_per_group(
        occurrences,
        ["example", "without"],
        ["rank"],
        _TOP_WORDS_PER_EXAMPLE,
        rank="place",
    )
    selected_df = (
        top_words.select(ranked.columns)
        .distinct()
        .union(ranked.filter(col("kind") == "shared"))
    )
    vocabulary = selected_df.toArrow().sort_by([("rank", "descending")])

    def serialize_words(fold: int, kind: str) -> bytes:
        predicate = (pc.field("without") == fold) & (pc.field("kind") == kind)
        return vocabulary.filter(predicate)["word"].to_numpy().tobytes()

    def build_dictionaries(fold: int) -> CompressionDictionaries:
        # Match offsets are measured from the end, so the shared words cost the same in both.
        ordinary, toxic, shared = (
            serialize_words(fold, kind) for kind in ("ordinary", "toxic", "shared")
        )
        return CompressionDictionaries(ordinary + shared, toxic + shared, window_words)

    return list(map(build_dictionaries, range(_NUM_FOLDS + 1)))


def _explode_distinct_words(examples: DataFrame) -> DataFrame:
    """Return one row per distinct ``word`` in each ``example``."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            words = [
                np.unique(hashes).view(np.int64)
                for hashes in compute_word_hashes(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "words", arrays.stack_to_list_array(words)
            )

    return (
        examples.withColumn("example", xxhash64("label", "text"))
        .mapInArrow(
            extract_words, "label int, fold int, example bigint, words array<bigint>"
        )
        .select("label", "fold", "example", explode("words").alias("word"))
    )


def _rank_words(examples: DataFrame, max_class_words: int) -> DataFrame:
    """Return the top-ranked words for each ``kind`` and held-out fold (``without``)."""

    def count_excluding_fold(fold: int) -> Column:
        is_train = col("fold") != fold
        label = col("label")
        return array(
            count_if(is_train & (label == 0)), count_if(is_train & (label == 1))
        )

    counts = array(*map(count_excluding_fold, range(_NUM_FOLDS + 1)))
    fold_scores = (
        _score_word(col("counts")[fold], totals).withField("without", lit(fold))
        for fold, totals in enumerate(examples.agg(counts).first()[0])
    )
    words = (
        _explode_distinct_words(examples)
        .groupBy("word")
        .agg(counts.alias("counts"), count("*").alias("examples"))
        .filter(col("examples") > 1)
        .select("word", inline(array(*fold_scores)))
    )
    order_by = [desc("merit"), "word"]
    top_words = top_n_per_group(
        words, ["without", "kind"], order_by, max(max_class_words, _SHARED_WORDS)
    )
    max_rank = when(col("kind") == "shared", _SHARED_WORDS).otherwise(max_class_words)
    return top_words.filter(col("rank") <= max_rank)


def _score_word(counts: Column, totals: Sequence[int]) -> Column:
    """Return a word's ``kind`` and ``merit`` from its (ordinary, toxic) ``counts`` and ``totals``.

    A word is class-specific if it is many times more likely in that class and the likelihood ratio
    exceeds the size of the smaller class, which keeps false positives rare as the sample grows.
    """
    doc_frequency = counts[0] + counts[1]
    ordinary_rate, toxic_rate = rates = [
        counts[label] / max(totals[label], 1) for label in (0, 1)
    ]
    log_likelihood_ratio = sum(
        zeroifnull(
            counts[label] * log(try_divide(rates[label] * sum(totals), doc_frequency))
        )
        for label in (0, 1)
    )
    is_significant = log_likelihood_ratio > math.log(max(min(totals), 100))

    def build_score(kind: str, score: Column) -> Column:
        return struct(lit(kind).alias("kind"), score.cast("double").alias("merit"))

    return (
        when(
            is_significant & (toxic_rate >= _MIN_LIFT * ordinary_rate),
            build_score("toxic", log_likelihood_ratio),
        )
        .when(
            is_significant & (ordinary_rate >= _MIN_LIFT * toxic_rate),
            build_score("ordinary", log_likelihood_ratio),
        )
        .otherwise(build_score("shared", doc_frequency))
    )
