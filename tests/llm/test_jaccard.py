import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_edge_case_rows, documents, prose
from tests.support import assert_same_rows, collect_rows
from tillstream.llm import jaccard, parity
from tillstream.llm.jaccard import find_similar_groups, find_similar_pairs

TOKEN_SETS = st.sets(st.integers(0, 2**64 - 1), max_size=60)


def build_shingle_sets(rows, width):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[i : i + width]) for i in starts}
    shingle_sets.pop(None, None)
    return shingle_sets


def brute_force_pairs(shingle_sets, threshold):
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if (n_shared := len(left & right)) and 100 * n_shared >= 100 * threshold * len(
            left | right
        ):
            yield left_id, right_id


def brute_force_groups(rows, threshold, width):
    shingle_sets = build_shingle_sets(rows, width)
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in brute_force_pairs(shingle_sets, threshold):
        min_label, max_label = sorted([labels[left_id], labels[right_id]])
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    sizes = Counter(labels.values())
    return [
        (doc_id, len(shingle_sets[doc_id]), label, sizes[label])
        for doc_id, label in labels.items()
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [
            f"new{rng.randrange(99)}"
        ] * rng.randint(1, 2)
    return " ".join(words)


def make_near_threshold_rows():
    """Return rows with many pairs just above and just below the similarity threshold.

    Covers near-duplicate clusters, edit chains, prefixes of increasing length and shared passages.
    """
    rng, texts = random.Random(4), []
    for seed, n_words in enumerate([4, 12, 25, 60, 150, 400, 3000]):
        original = revision = prose(seed, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, n_words // 50 + 1))
            for _ in range(14)
        ]
        texts += [
            revision := apply_random_edits(rng, revision, n_words // 80 + 1)
            for _ in range(8)
        ]
    texts += [
        " ".join(prose(9, 400).split()[: int(8 * 1.11**step)]) for step in range(36)
    ]
    texts += [
        f"{prose(10, 80)} {prose(100 + seed, 2 + seed % 25)}" for seed in range(60)
    ]
    texts += [apply_random_edits(rng, prose(11, 120), 2) for _ in range(90)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@settings(deadline=None, database=None)
@given(TOKEN_SETS, TOKEN_SETS, TOKEN_SETS, st.integers(1, 20))
def test_sketch_distance_is_lower_bound_on_set_distance(
    shared, left, right, n_segments
):
    token_sets = shared | left, shared | right
    sketches = (
        parity.sketch(np.array(sorted(tokens), np.uint64), n_segments)
        for tokens in token_sets
    )
    assert parity.distance_lower_bounds(*sketches).sum() <= len(
        token_sets[0] ^ token_sets[1]
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10)])
def test_similar_sets_share_size_band_with_sufficient_distance_limit(threshold):
    bands = parity.SizeBands(threshold)
    for small_size, large_size in itertools.combinations_with_replacement(
        range(1, 150), 2
    ):
        for n_shared in range(small_size, 0, -1):
            if n_shared < threshold * (small_size + large_size - n_shared):
                break
            band = bands.bands(small_size)[-1]
            limit = min(bands.limit(small_size, band), bands.limit(large_size, band))
            assert band in bands.bands(large_size)
            assert (
                small_size + large_size - 2 * n_shared <= limit < bands.segments(band)
            )


@pytest.mark.parametrize(
    ("threshold", "width", "tile_rows"), [(0.9, 3, 512), (0.8, 5, 7)]
)
def test_groups_match_brute_force(spark, threshold, width, tile_rows):
    rows = make_near_threshold_rows()
    groups_df = find_similar_groups(documents(spark, rows), threshold, width, tile_rows)
    assert_same_rows(groups_df, brute_force_groups(rows, threshold, width))


def test_pairs_include_all_similar_distinct_sets_and_one_edge_per_duplicate(spark):
    rows = make_near_threshold_rows() + [
        (900, None),
        (901, ""),
        (None, "a"),
        (902, "a"),
        (902, "a"),
    ]
    sets = build_shingle_sets(rows, 3)
    canonical_ids = {
        doc_id: min(other_id for other_id in sets if sets[other_id] == sets[doc_id])
        for doc_id in sets
    }
    expected = {
        (source, target, canonical_ids[source] != source)
        for target, source in map(sorted, brute_force_pairs(sets, 0.9))
        if canonical_ids[target] == target and canonical_ids[source] in (source, target)
    }
    assert_same_rows(
        find_similar_pairs(documents(spark, rows), 0.9, 3, tile_rows=16), list(expected)
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = [
        " ".join("abcdefghi"),
        "\t".join("ABCDEFGHIJ"),
        " ".join("bcdefghijk"),
        "É",
        "é",
    ]
    groups_df = find_similar_groups(documents(spark, list(enumerate(texts))), 0.9, 1)
    assert sorted(collect_rows(groups_df, "doc_id", "component_id")) == list(
        enumerate([0, 0, 2, 3, 4])
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_verified = jaccard._SimilarityJoin.verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.select("source", "target").distinct().count())
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard._SimilarityJoin, "verified", count_and_verify)
    texts = [apply_random_edits(rng, prose(1, 200), 1) for _ in range(1500)] + [
        prose(2, 200)
    ] * 1500
    groups_df = find_similar_groups(documents(spark, list(enumerate(texts))))
    assert set(collect_rows(groups_df, "component_id", "component_size")) == {
        (0, 1500),
        (1500, 1500),
    }
    assert sum(pair_counts) <= 4 * 1500


def test_edge_case_rows_match_brute_force(spark):
    docs = documents(
        spark, make_edge_case_rows(), "component_id", "size", "key", "source"
    )
    assert_same_rows(
        find_similar_groups(docs), brute_force_groups(make_edge_case_rows(), 0.8, 5)
    )


def test_id_with_two_texts_connects_both_groups(spark):
    text_a, text_b = prose(1, 100), prose(2, 104)
    docs = documents(
        spark, [(1, f"{text_a} more"), (2, f"{text_b} more"), (3, text_a), (3, text_b)]
    )
    assert_same_rows(
        find_similar_groups(docs), [(1, 97, 1, 3), (2, 101, 1, 3), (3, 100, 1, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_groups(documents(spark, [])).count() == 0
