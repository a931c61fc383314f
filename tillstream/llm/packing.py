"""Pack documents into training sequences with sum-of-squares bin packing.

The algorithm keeps the number of open bins roughly equal across fill levels, so most documents get
an exact fit (Csirik et al., "On the sum-of-squares algorithm for bin packing", JACM 2006). It is
an online algorithm, so each task packs its own partition and no shuffle is needed.
"""

import itertools
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillstream.llm.arrays import (
    split_by_offsets,
    stack_to_list_array,
    slice_text_batches,
)
from tillstream.llm.frames import select_texts
from tillstream.llm.tokenizing import SharedTokenizer

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_SEQUENCES_PER_TASK = 2**36


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class SumOfSquaresPacker:
    """Per-task bin packer. ``levels[h]`` is the number of open bins holding ``h`` tokens."""

    def __init__(self, capacity: int, max_open: int):
        self.levels = np.zeros(capacity + 1, np.int64)
        self._capacity = capacity
        self._max_open = max_open
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level where adding a piece minimizes the sum of squared bin counts.

        Level 0 means a new bin. Empty and full bins are not counted. Ties go to the highest level.
        """
        source_counts = self.levels[: self._capacity - length + 1]
        target_counts = self.levels[length:]
        cost_delta = 2.0 * target_counts + 1
        cost_delta[-1] = 0
        cost_delta[1:] += np.where(
            source_counts[1:] > 0, 1 - 2 * source_counts[1:], np.inf
        )
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any bins completed as a result."""
        while len(piece.ids) > self._capacity:
            full_piece, piece = piece.cut(self._capacity)
            yield [full_piece]

        level = self.best_level(len(piece.ids))
        bin_pieces = [*self._open[level].pop(), piece] if level else [piece]
        self.levels[level] -= bool(level)
        level += len(piece.ids)
        if level == self._capacity:
            yield bin_pieces
            return
        self._open[level].append(bin_pieces)
        self.levels[level] += 1
        if self.levels.sum() > self._max_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Flush open bins, filling the fullest from the emptiest with at most one split per bin."""
        pending_bins = deque(
            bin_pieces
            for level in sorted(self._open)
            for bin_pieces in self._open[level]
        )
        self._open.clear()
        self.levels[:] = 0
        while pending_bins:
            bin_pieces = pending_bins.pop()
            free_space = self._capacity - sum(len(piece.ids) for piece in bin_pieces)
            while free_space and pending_bins:
                moved_piece, remainder = pending_bins[0].pop().cut(free_space)
                bin_pieces.append(moved_piece)
                free_space -= len(moved_piece.ids)
                if len(remainder.ids):
                    pending_bins[0].append(remainder)
                elif not pending_bins[0]:
                    pending_bins.popleft()
            yield bin_pieces


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and pack them into sequences of ``capacity`` tokens.

    Returns one row per sequence with a unique ``sequence_id``, unpadded ``ids`` and ``pieces``.
    Each piece covers ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at ``start``
    in the document and at ``offset`` in the sequence. Long documents are split into full sequences,
    and the remainder is packed like a short document. When a task ends or exceeds ``max_open`` open
    bins, those bins are consolidated so that at most one needs padding.

    Null or empty text encodes to just ``end_id``. All rows are packed, including duplicates and
    rows with a null ``doc_id``. Other columns are ignored, and empty input returns an empty result.
    The output depends on the input partitioning but not on row order within a partition, so task
    retries are deterministic.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = SharedTokenizer(docs_df.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        packer = SumOfSquaresPacker(capacity, max_open)
        sequence_ids = itertools.count(
            TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        )
        for batch in slice_text_batches(batches):
            encoded_docs = split_by_offsets(*encoder.encode(batch["text"], end_id))
            completed_bins = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoded_docs, strict=True
            ):
                # Copy, since a view would keep the whole batch's ids in memory while its bin is open.
                completed_bins += packer.add(Piece(doc_id, len(ids), 0, ids.copy()))
            yield from _build_sequence_batches(completed_bins, sequence_ids)
        yield from _build_sequence_batches(list(packer.close()), sequence_ids)

    fields = ", ".join(f"{name}: bigint" for name in _PIECE_FIELDS)
    schema = f"sequence_id bigint, ids array<int>, pieces array<struct<{fields}>>"
    return (
        select_texts(docs_df)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )


def _build_sequence_batches(
    bins: list[list[Piece]], sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    if bins:
        yield pa.record_batch(
            {
                "sequence_id": list(itertools.islice(sequence_ids, len(bins))),
                "ids": stack_to_list_array(
                    [np.concatenate([piece.ids for piece in pieces]) for pieces in bins]
                ),
                "pieces": pa.array(
                    [list(_iter_piece_metadata(pieces)) for pieces in bins],
                    _PIECES_TYPE,
                ),
            }
        )


def _iter_piece_metadata(pieces: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset
        offset += len(piece.ids)
