"""Simple-8b codec for token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of each word are a selector for how many ids are packed into the other 60. An id too
large for the chosen bit width is replaced by the escape value and stored in a separate list, so a
rare outlier does not increase the width of its neighbors. Words never cross block boundaries and
block offsets are stored, so any range of blocks can be decoded independently.

Payload layout (little-endian): the header; an offset table with the cumulative word and escape
counts (32 bits each) at each block start and at the end; the packed words; the escaped ids.
"""

import struct

import numpy as np

IDS_PER_BLOCK = 1024

# Ids per word and bits per id, indexed by selector.
_SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_MAGIC = b"SIMPLE8B"
# Header fields: magic bytes, id count, ids per block, escape value, bytes per escaped id.
_HEADER_FORMAT = "<8sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def encode(ids: np.ndarray, block_size: int = IDS_PER_BLOCK) -> bytes:
    """Encode ids in the range 0 to ``2 ** 32 - 1`` as a Simple-8b payload."""
    max_id = int(ids.max(initial=0))
    if ids.min(initial=0) < 0 or max_id >= 2**32:
        raise ValueError("ids must be unsigned 32-bit integers")
    ids = ids.astype(np.uint32)
    escape_bytes = 2 if max_id < 2**16 else 4
    escape_value = _choose_escape_value(ids, escape_bytes)
    escape_indices = np.flatnonzero(ids >= escape_value)
    values = np.minimum(ids, escape_value)

    block_offsets = np.append(np.arange(0, len(ids), block_size), len(ids))
    densest_selectors = _find_densest_selectors(values, block_size)
    word_starts = _find_word_starts(densest_selectors, block_offsets)
    selectors = densest_selectors[word_starts]
    words = selectors.astype("<u8") << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots = np.arange(_SELECTOR_COUNTS[selector])[:, None]
        shifts = (slots * _SELECTOR_BIT_WIDTHS[selector]).astype(np.uint64)
        words[word_indices] |= np.bitwise_or.reduce(
            values[word_starts[word_indices] + slots] << shifts
        )

    offsets = np.column_stack(
        [
            np.searchsorted(word_starts, block_offsets),
            np.searchsorted(escape_indices, block_offsets),
        ]
    )
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), block_size, escape_value, escape_bytes
    )
    body = offsets.astype("<u4"), words, ids[escape_indices].astype(f"<u{escape_bytes}")
    return header + b"".join(part.tobytes() for part in body)


def decode(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in ``[start, stop)``, reading only the blocks that overlap that range."""
    if len(payload) < _HEADER_BYTES or payload[: len(_MAGIC)] != _MAGIC:
        raise ValueError("this is not a Simple-8b payload")
    _, num_ids, block_size, escape_value, escape_bytes = struct.unpack_from(
        _HEADER_FORMAT, payload
    )
    start, stop, _ = slice(start, stop).indices(num_ids)
    if start >= stop:
        return np.zeros(0, np.uint32)

    num_offsets = -(-num_ids // block_size) + 1
    offsets = np.frombuffer(payload, "<u4", 2 * num_offsets, _HEADER_BYTES).reshape(
        -1, 2
    )
    words_offset = _HEADER_BYTES + offsets.nbytes
    words = np.frombuffer(payload, "<u8", offsets[-1, 0], words_offset)
    escaped_ids = np.frombuffer(
        payload, f"<u{escape_bytes}", offsets[-1, 1], words_offset + words.nbytes
    )

    start_block = start // block_size
    stop_block = -(-stop // block_size)
    ids = _unpack(words[offsets[start_block, 0] : offsets[stop_block, 0]])
    ids[ids == escape_value] = escaped_ids[
        offsets[start_block, 1] : offsets[stop_block, 1]
    ]
    return ids[start - start_block * block_size : stop - start_block * block_size]


def _choose_escape_value(ids: np.ndarray, escape_bytes: int) -> int:
    """Return the all-ones value for the bit width with the smallest estimated encoded size."""

    def estimate_size(selector: int) -> float:
        num_escapes = np.count_nonzero(
            ids >= 2 ** int(_SELECTOR_BIT_WIDTHS[selector]) - 1
        )
        return 8 * len(ids) / _SELECTOR_COUNTS[selector] + escape_bytes * num_escapes

    return (
        2
        ** int(
            _SELECTOR_BIT_WIDTHS[
                min(
                    np.flatnonzero(
                        (_SELECTOR_BIT_WIDTHS > 0) & (_SELECTOR_BIT_WIDTHS < 32)
                    ),
                    key=estimate_size,
                )
            ]
        )
        - 1
    )


def _find_densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """For each start position, return the selector that packs the most values within the block."""
    num_blocks = -(-len(values) // block_size)
    # Pad the last block with a bit width too large for any selector.
    max_widths = np.full(num_blocks * block_size, 255, np.uint8)
    max_widths[: len(values)] = np.frexp(values)[1]
    max_widths = max_widths.reshape(num_blocks, block_size)
    window_size = 1
    selectors = np.full(max_widths.shape, len(_SELECTOR_COUNTS) - 1, np.uint8)
    for count, width in zip(
        _SELECTOR_COUNTS[-2::-1].tolist(),
        _SELECTOR_BIT_WIDTHS[-2::-1].tolist(),
        strict=True,
    ):
        max_widths = np.maximum(
            max_widths[:, : window_size - count], max_widths[:, count - window_size :]
        )
        window_size = count
        selectors[:, : max_widths.shape[1]] -= max_widths <= width
    return selectors.ravel()[: len(values)]


def _find_word_starts(
    densest_selectors: np.ndarray, block_offsets: np.ndarray
) -> np.ndarray:
    """Return the index of each word's first value, advancing all blocks one word per iteration."""
    is_start = np.zeros(len(densest_selectors), bool)
    cursors = block_offsets[:-1]
    block_ends = block_offsets[1:]
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + _SELECTOR_COUNTS[densest_selectors[cursors]]
        cursors, block_ends = (
            cursors[cursors < block_ends],
            block_ends[cursors < block_ends],
        )
    return np.flatnonzero(is_start)


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.intp)
    counts = _SELECTOR_COUNTS[selectors]
    word_starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots = np.arange(_SELECTOR_COUNTS[selector])[:, None]
        width = int(_SELECTOR_BIT_WIDTHS[selector])
        shifted = words[word_indices] >> (slots * width).astype(np.uint64)
        values[word_starts[word_indices] + slots] = shifted & (2**width - 1)
    return values
