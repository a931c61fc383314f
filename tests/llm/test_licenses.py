import random
import re

import pytest

from tests.llm.corpus import make_edge_case_rows, documents, prose
from tests.support import assert_same_rows
from tillstream.llm.licenses import (
    LICENSE_PHRASES,
    NoticeFinder,
    LicensePhrase,
    scan_licenses,
)

FINDER = NoticeFinder(LICENSE_PHRASES)


def extract_words(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(rng, text, n_edits):
    """Corrupt the text with random character insertions, deletions and substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", "x", "é", " ", "l"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_notices_include_edit_distance_and_offsets():
    # The misspellings are intentional.
    text = "Café © 2024 -- ALL\n rights,  Reserved! See the Genral Public Licence (CC-BY-SA)."
    n_words, notices = FINDER.scan(text)
    matches = {
        (label, n_edits, word_index, text[start:end])
        for label, _, n_edits, word_index, start, end in notices
    }
    assert n_words == 14
    assert matches == {
        ("reserved", 0, 3, "ALL\n rights,  Reserved"),
        ("gpl", 2, 8, "Genral Public Licence"),
        ("cc-by", 0, 11, "CC-BY"),
        ("cc-by-sa", 0, 11, "CC-BY-SA"),
    }


@pytest.mark.parametrize(
    "text", ["acc by", "cc bye", "submit license", "all nights deferred", ""]
)
def test_partial_words_and_dissimilar_phrases_do_not_match(text):
    assert FINDER.scan(text)[1] == []


def test_reports_overlapping_exact_matches():
    notices = NoticeFinder([LicensePhrase("free free", "free", 1)]).scan(
        "free free free, free"
    )[1]
    assert [(n_edits, word_index) for _, _, n_edits, word_index, _, _ in notices] == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]


@pytest.mark.parametrize("phrase", LICENSE_PHRASES, ids=lambda phrase: phrase.words)
def test_seed_based_search_matches_brute_force(phrase):
    rng = random.Random(phrase.words)
    finder = NoticeFinder([phrase])
    for seed in range(60):
        noisy_phrase = add_typos(
            rng, phrase.words, rng.randint(0, phrase.max_edits + 2)
        )
        text = f"{prose(seed, seed % 3)} {noisy_phrase} {prose(seed, seed % 2)}"
        words = extract_words(text)
        spans = (" ".join(words[i:j]) for j in range(len(words) + 1) for i in range(j))
        min_distance = min(edit_distance(span, phrase.words) for span in spans)

        notices = finder.scan(text)[1]
        assert min((notice[2] for notice in notices), default=None) == (
            min_distance if min_distance <= phrase.max_edits else None
        )
        for _, _, n_edits, _, start, end in notices:
            assert (
                edit_distance(" ".join(extract_words(text[start:end])), phrase.words)
                == n_edits
            )


def test_scans_edge_case_rows_without_truncation(spark):
    rows = [*make_edge_case_rows(), (99, f"{prose(5, 80_000)} all rigts reserved")]
    scanned_df = scan_licenses(documents(spark, rows, "labels", "score", "notices"))
    expected = [
        (
            doc_id,
            len(extract_words(text)),
            *(("reserved", 18 / 19) if doc_id == 99 else ("", 0.0)),
        )
        for doc_id, text in rows
    ]
    actual_df = scanned_df.selectExpr(
        "doc_id", "n_words", "array_join(labels, ',')", "score"
    )
    assert_same_rows(actual_df, expected)
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_phrase_too_short_for_max_edits():
    with pytest.raises(ValueError, match="too short"):
        LicensePhrase("cc", "cc", 1)
