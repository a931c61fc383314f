import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import make_edge_case_rows, documents, encode_with_library, prose
from tillstream.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from tillstream.llm.queries import BYTE_TOKENIZER, resolve_tokenizer_path


def piece(length):
    return Piece(0, length, 0, np.arange(length))


def collect_packed_sequences(docs, **options):
    sequences_df = pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), 0, **options
    )
    return sequences_df.toArrow().to_pylist()


def test_placement_minimizes_sum_of_squares():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(capacity=16, max_open=10**6)

    def placement_cost(level, length):
        counts = packer.levels.copy()
        counts[level] -= 1
        counts[level + length] += 1
        return (counts[1:16] ** 2).sum()

    for length in (rng.randint(1, 16) for _ in range(2000)):
        candidate_levels = [
            level for level in range(17 - length) if not level or packer.levels[level]
        ]
        min_cost = min(placement_cost(level, length) for level in candidate_levels)
        list(packer.add(piece(length)))
        assert (packer.levels**2).sum() == min_cost


def test_sum_of_squares_heuristic_alone_fills_nearly_all_windows():
    rng = random.Random(2)
    packer = SumOfSquaresPacker(capacity=100, max_open=10**6)
    full_windows = [
        window
        for _ in range(20_000)
        for window in packer.add(piece(rng.randint(1, 60)))
    ]
    assert packer.levels.sum() < 0.01 * len(full_windows)


def test_poorly_fitting_pieces_respect_max_open_and_leave_one_partial_window():
    packer, windows = SumOfSquaresPacker(capacity=10, max_open=49), []
    for _ in range(999):
        windows += packer.add(piece(6))
        assert packer.levels.sum() <= 49
    size_counts = Counter(
        sum(len(p.ids) for p in window) for window in [*windows, *packer.close()]
    )
    assert size_counts == {10: 599, 4: 1}


@pytest.mark.parametrize("capacity", [1, 64, 1024])
def test_every_token_is_packed_exactly_once(spark, capacity):
    rows = make_edge_case_rows() + [
        (100 + seed, prose(seed, seed)) for seed in range(60)
    ]
    rows = [
        (doc_id, text) for doc_id, text in rows if capacity > 1 or len(text or "") < 99
    ]
    sequences = collect_packed_sequences(
        documents(spark, rows, "ids", "pieces", "start"), capacity=capacity
    )

    token_counts = Counter()
    for sequence in sequences:
        offset = 0
        for piece_info in sequence["pieces"]:
            assert piece_info["offset"] == offset and piece_info["length"] > 0
            ids = enumerate(
                sequence["ids"][offset : offset + piece_info["length"]],
                piece_info["start"],
            )
            token_counts.update(
                (piece_info["doc_id"], piece_info["doc_tokens"], *token)
                for token in ids
            )
            offset += piece_info["length"]
        assert offset == len(sequence["ids"]) <= capacity

    encoded_docs = [
        (doc_id, [*encode_with_library(BYTE_TOKENIZER, text), 0])
        for doc_id, text in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert sum(len(sequence["ids"]) < capacity for sequence in sequences) <= 3


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(seed, prose(seed, 10 + seed)) for seed in range(40)]
    forward_df, reversed_df = (
        documents(spark, ordering, partitions=1) for ordering in (rows, rows[::-1])
    )
    assert collect_packed_sequences(
        forward_df, capacity=128
    ) == collect_packed_sequences(reversed_df, capacity=128)


def test_empty_input_returns_no_sequences(spark):
    assert collect_packed_sequences(documents(spark, [])) == []
