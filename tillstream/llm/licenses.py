"""Detect short license notices with fuzzy matching that tolerates misspellings.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds, so at least one must match exactly.
An Aho-Corasick automaton finds all seeds in one pass, and approximate matching runs only on a small
window around each hit (Navarro, "A guided tour to approximate string matching", 2001).
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    lit,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm.arrays import NOT_ALPHANUMERIC, slice_text_batches
from tillstream.llm.frames import select_texts

_SEPARATORS_TO_SPACES = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))
_WORD_PATTERN = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")
_NOTICE_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)}
)


def normalize_text(text: str) -> str:
    """Lowercase A-Z and join the words with single spaces, adding one space at each end."""
    return b" ".join(
        [b"", *text.encode().lower().translate(_SEPARATORS_TO_SPACES).split(), b""]
    ).decode()


@dataclass(frozen=True)
class LicensePhrase:
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    words: str
    label: str
    max_edits: int = 0

    def __post_init__(self):
        if not 0 <= 2 * self.max_edits < len(normalize_text(self.words).strip(" ")):
            raise ValueError(f"{self.words!r} is too short for {self.max_edits} edits")

    def seeds(self) -> list[tuple[int, str]]:
        """Split the normalized phrase evenly into ``max_edits + 1`` ``(offset, seed)`` pairs."""
        normalized = normalize_text(self.words)
        n_seeds = self.max_edits + 1
        offsets = [len(normalized) * i // n_seeds for i in range(n_seeds + 1)]
        return [(start, normalized[start:end]) for start, end in pairwise(offsets)]


# Common license notice phrases. The shortest require an exact match to avoid false positives.
LICENSE_PHRASES = (
    LicensePhrase("cc by", "cc-by"),
    LicensePhrase("cc by nc", "cc-by-nc"),
    LicensePhrase("cc by nd", "cc-by-nd"),
    LicensePhrase("cc by sa", "cc-by-sa"),
    LicensePhrase("creative commons attribution", "cc-by", 3),
    LicensePhrase("general public license", "gpl", 2),
    LicensePhrase("apache license", "apache", 1),
    LicensePhrase("mit license", "mit", 1),
    LicensePhrase("bsd license", "bsd", 1),
    LicensePhrase("mozilla public license", "mpl", 2),
    LicensePhrase("all rights reserved", "reserved", 2),
)


class NoticeFinder:
    """Finds license phrases in one text at a time."""

    def __init__(self, phrases: Sequence[LicensePhrase]):
        entries_by_seed = defaultdict(list)
        self._patterns = {}
        for phrase in dict.fromkeys(phrases):
            normalized = normalize_text(phrase.words)
            for offset, seed in phrase.seeds():
                entries_by_seed[seed].append(
                    (phrase, offset + len(seed) - 1, len(normalized))
                )
            literal = regex.escape(normalized[1:-1])
            self._patterns[phrase] = [
                regex.compile(f"(?:{literal}){{e<={edits}}}" if edits else literal)
                for edits in range(phrase.max_edits + 1)
            ]
        self._seeds = ahocorasick.Automaton()
        for seed, entries in entries_by_seed.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the text's word count and its notices in order of appearance."""
        normalized = normalize_text(text)
        matches = sorted(self._best_matches(normalized), key=lambda match: match[:2])
        spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if matches else []
        )
        notices, word_index, cursor = [], 0, 0
        for left, right, edits, phrase in matches:
            word_index = word_index + normalized.count(" ", cursor, left)
            cursor = left
            start = spans[word_index][0]
            end = spans[word_index + normalized.count(" ", left + 1, right)][1]
            notices.append((phrase.label, phrase.words, edits, word_index, start, end))
        return normalized.count(" ") - 1, notices

    def _candidates(self, normalized: str) -> dict[LicensePhrase, set[tuple[int, int]]]:
        """Return each phrase's candidate spans around its seed hits, as pairs of space positions."""

        def find_nearby_spaces(position: int, radius: int) -> list[int]:
            window = range(
                max(position - radius, 0), min(position + radius + 1, len(normalized))
            )
            return [i for i in window if normalized[i] == " "]

        candidates = defaultdict(set)
        for seed_end, entries in self._seeds.iter(normalized):
            for phrase, offset, length in entries:
                start = seed_end - offset
                for left in find_nearby_spaces(start, phrase.max_edits):
                    right_bounds = find_nearby_spaces(
                        start + length - 1, phrase.max_edits
                    )
                    candidates[phrase].update((left, right) for right in right_bounds)
        return candidates

    def _best_matches(
        self, normalized: str
    ) -> Iterator[tuple[int, int, int, LicensePhrase]]:
        """Yield all exact matches, and fuzzy ones that overlap no better match of the same phrase."""
        for phrase, spans in self._candidates(normalized).items():
            matched_positions: set[int] = set()
            for edits, pattern in enumerate(self._patterns[phrase]):
                for left, right in sorted(spans):
                    positions = range(left + 1, right)
                    is_eligible = not edits or matched_positions.isdisjoint(positions)
                    if is_eligible and pattern.fullmatch(normalized[left + 1 : right]):
                        matched_positions.update(positions)
                        yield left, right, edits, phrase


def scan_licenses(
    docs: DataFrame, phrases: Sequence[LicensePhrase] = LICENSE_PHRASES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``notices``, their sorted ``labels`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A notice covers
    whole words, regardless of the separators between them. It has a ``label``, ``phrase`` and
    ``edits``, the 0-based index of its first ``word``, and its character span from ``start`` to
    ``end`` (exclusive). The score is the highest ``1 - edits / len(phrase)``, or 0 without notices.

    Null texts are treated as empty, and long texts are not truncated. Every input row produces an
    output row, including duplicates and rows with a null id. Other columns are ignored, and empty
    input gives empty output.
    """
    if not phrases:
        raise ValueError("there must be a phrase to look for")

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(phrases)
        for batch in slice_text_batches(batches):
            n_words, notices = zip(
                *map(finder.scan, batch["text"].to_pylist()), strict=True
            )
            yield pa.record_batch(
                [batch["doc_id"], n_words, notices], _SCAN_RESULT_SCHEMA
            )

    match_scores = transform(
        "notices", lambda notice: 1 - notice["edits"] / F.length(notice["phrase"])
    )
    return (
        select_texts(docs)
        .mapInArrow(scan_batches, from_arrow_schema(_SCAN_RESULT_SCHEMA))
        .withColumn("labels", array_sort(array_distinct("notices.label")))
        .withColumn("score", coalesce(array_max(match_scores), lit(0.0)))
    )
