"""Parity sketches that give a lower bound on the symmetric difference size of two sets.

Each token flips one of the 32 parity bits in one segment. Shared tokens cancel when two sketches
are XORed, so each differing parity bit implies a token present in only one set. The upper 32 bits
of a segment hold the XOR of additional token hash bits, so segments with different tokens rarely
collide.
"""

import bisect
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

NUM_BANDS = 64

_BAND_MAX_SIZES = [math.ceil(4 * 1.5**band) for band in range(NUM_BANDS)]
_PARITY_MASK = 2**32 - 1


@dataclass(frozen=True)
class SizeBands:
    """Size banding that makes every pair with Jaccard similarity >= ``threshold`` a candidate.

    A pair is compared in the band of its smaller set. Sketches in that band have more segments than
    the maximum number of differing tokens, so by the pigeonhole principle some segments match.
    """

    threshold: Fraction

    def most_differences(self, size: int) -> int:
        """Return the maximum symmetric difference size between a set of ``size`` and a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def bands(self, size: int) -> range:
        """Return the set's own band and the bands of smaller sets that could meet the threshold."""
        min_size = size - size * (1 - self.threshold) // 1
        first_band, last_band = (
            bisect.bisect_left(_BAND_MAX_SIZES, set_size)
            for set_size in (min_size, size)
        )
        return range(first_band, last_band + 1)

    def limit(self, size: int, band: int) -> int:
        return self.most_differences(min(size, _BAND_MAX_SIZES[band]))

    def segments(self, band: int) -> int:
        """Return the band's segment count, with 25% extra so a set can skip its most frequent ones."""
        return 5 * self.most_differences(_BAND_MAX_SIZES[band]) // 4 + 4


def sketch(token_hashes: np.ndarray, num_segments: int) -> np.ndarray:
    """Compute a set's sketch segments from its 64-bit token hashes, which must be sorted ascending."""
    codes = (token_hashes >> 5 << 32) | (np.uint64(1) << (token_hashes & 31))
    prefix_xor = np.zeros(len(token_hashes) + 1, np.uint64)
    np.bitwise_xor.accumulate(codes, out=prefix_xor[1:])
    segment_ids = (token_hashes >> 32) * num_segments >> 32
    boundary_xor = prefix_xor[
        segment_ids.searchsorted(np.arange(num_segments + 1, dtype=np.uint64))
    ]
    return (boundary_xor[1:] ^ boundary_xor[:-1]).view(np.int64)


def distance_lower_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each pair of segments.

    The bound is the Hamming distance of the parity bits, or 2 if only the upper bits differ.
    """
    diff_bits = left ^ right
    distance = np.bitwise_count(diff_bits & _PARITY_MASK)
    return np.where((distance == 0) & (diff_bits != 0), np.uint8(2), distance)
