"""Bottom-k sketches: the ``k`` smallest hashes of a text's shingles, in ascending order.

A sketch is a uniform sample of shingles, drawn consistently across texts, so two sketches estimate
the overlap of their texts (Broder, "On the resemblance and containment of documents", 1997). A
sketch with fewer than ``k`` hashes covers every shingle, which makes the estimates exact. The
implementation uses only built-in Spark functions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lpad,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillstream.llm.frames import select_texts, unpack_row_struct
from tillstream.operators.ranking import top_n_per_group
from tillstream.operators.rows import prevent_filter_pushdown

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def compute_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Sketch the shingles of ``shingle_words`` whitespace-separated words, without normalization.

    A shorter text forms a single shingle, and a null or blank text has none.
    """
    if k < 1 or shingle_words < 1:
        raise ValueError(
            "a sketch needs at least one hash, and a shingle at least one word"
        )

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, greatest(size(words) - shingle_words + 1, lit(1))
        )
        return transform(
            start_words, lambda _, i: xxhash64(F.slice(words, i + 1, shingle_words))
        )

    words = array_remove(split(coalesce(text, lit("")), r"\s+"), "")
    return _bottom_k(_evaluate_once(words, hash_shingles), k)


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets.

    Merging chunks of a text that overlap by ``shingle_words - 1`` words gives the full text's sketch.
    """
    return _bottom_k(concat(left, right), k)


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the ``k``-th smallest hash."""
    sampling_rate = (_hash_threshold(sketch, k).cast("double") + 2.0**63 + 1) / 2.0**64
    return when(size(sketch) < k, size(sketch)).otherwise(
        greatest((k - 1) / sampling_rate, lit(k))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    threshold = least(_hash_threshold(left, k), _hash_threshold(right, k))
    intersection_size = size(array_intersect(left, right))
    union_size = (
        _count_up_to(left, threshold)
        + _count_up_to(right, threshold)
        - intersection_size
    )
    return when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``part`` that are in ``whole``, or 1 if it has none.

    Returns null if ``whole`` is so much longer that its sketch samples no shingle of ``part``.
    """
    sample_size = _count_up_to(part, _hash_threshold(whole, k))
    intersection_size = size(array_intersect(part, whole))
    return when(size(part) == 0, 1.0).otherwise(
        try_divide(intersection_size, sample_size)
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Format a sketch as a hex string with 16 digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, the ``sketch`` of its full text and estimated ``n_shingles``.

    Null and blank texts get an empty sketch. Every input row produces an output row, including
    duplicates and rows with a null id. Other columns are ignored, and empty input gives empty output.
    """
    sketch = compute_sketch(col("text"), k, shingle_words).alias("sketch")
    sketch_df = prevent_filter_pushdown(
        select_texts(docs).select("doc_id", sketch), "sketch"
    )
    return sketch_df.withColumn("n_shingles", estimate_distinct_count(col("sketch"), k))


def compare_versions(
    docs: DataFrame,
    other_cols: Sequence[str],
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_cols``.

    Adds the text's ``fingerprint`` and ``n_shingles``. For each other column ``x`` it adds
    ``x_fingerprint``, the Jaccard similarity ``near_x``, and the text's containment in it,
    ``within_x``. Existing columns with these names are replaced. Null texts are treated as empty,
    and every row is kept.
    """
    text_cols = ["text", *other_cols]
    sketches = array(
        *(compute_sketch(docs[name], k, shingle_words) for name in text_cols)
    )
    packed_df = docs.select(struct("*").alias("row"), sketches.alias("sketches"))
    text_sketch, *other_sketches = (col("sketches")[i] for i in range(len(text_cols)))
    new_columns = {
        "fingerprint": sketch_to_hex(text_sketch),
        "n_shingles": estimate_distinct_count(text_sketch, k),
    }
    for name, other_sketch in zip(other_cols, other_sketches, strict=True):
        new_columns[f"{name}_fingerprint"] = sketch_to_hex(other_sketch)
        new_columns[f"near_{name}"] = estimate_jaccard(text_sketch, other_sketch, k)
        new_columns[f"within_{name}"] = estimate_containment(
            text_sketch, other_sketch, k
        )
    return unpack_row_struct(
        prevent_filter_pushdown(packed_df, "sketches"), new_columns
    )


def merge_by_key(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` column within each group, such as a site or the parts of a book.

    Each task keeps only its ``k`` smallest hashes per group, so groups can be arbitrarily large.
    Null keys form their own group, and null sketches are treated as empty.
    """
    group_key = struct(*keys).alias("group")
    hashes = sketches.select(
        group_key, explode_outer("sketch").alias("hash")
    ).distinct()
    smallest_hashes = top_n_per_group(hashes, ["group"], [asc_nulls_last("hash")], k)
    merged_sketch = sort_array(collect_list("hash")).alias("sketch")
    return (
        smallest_hashes.groupBy("group").agg(merged_sketch).select("group.*", "sketch")
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _hash_threshold(sketch: Column, k: int) -> Column:
    """Return the hash value up to which the sketch contains every shingle of its text."""
    return coalesce(get(sketch, k - 1), lit(_MAX_HASH))


def _count_up_to(sketch: Column, threshold: Column) -> Column:
    return size(F.filter(sketch, lambda value: value <= threshold))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per element."""
    return transform(array(value), func)[0]
