"""Check queries on the sample tables against reference SQL, the tokenizer and held-out labels."""

import hashlib
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import encode_with_library
from tests.llm.test_licenses import extract_words
from tests.support import assert_same_rows, collect_rows, run_sql
from tillstream.llm import queries
from tillstream.llm.frames import read_table
from tillstream.reference_sql import load_reference_sql

BASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        sorted(
            collect_rows(pq.read_table(f"{tables}/documents.parquet"), "doc_id", "text")
        )
    )


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.similar_documents])
def test_query_matches_reference_sql(spark, tables, query):
    result_df = query(spark, tables)
    expected = run_sql(tables, load_reference_sql(query))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_packed_piece_checksums_match_token_ids(spark, tables, texts):
    ids_by_doc = {
        doc_id: [*encode_with_library(queries.BYTE_TOKENIZER, texts[doc_id]), 0]
        for doc_id in texts
    }
    pieces = collect_rows(queries.packed_pieces(spark, tables))
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, sequence_id, _ in pieces:
        assert checksum == crc32(ids_by_doc[doc_id][start : start + length])
        assert doc_tokens == len(ids_by_doc[doc_id])
        sequence_lengths[sequence_id] += length
    assert (
        sequence_lengths.total()
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * 1024 * len(sequence_lengths)
    )


def test_bpe_round_trip_matches_library_tokenizer(spark, tables, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = encode_with_library(queries.BYTE_TOKENIZER, text)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert_same_rows(queries.bpe_round_trip(spark, tables), expected)


def test_token_stream_matches_library_tokenizer(spark, tables, texts):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = [*encode_with_library(queries.WORD_TOKENIZER, text), 1]
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_stream(spark, tables), expected)


def test_license_notices_count_exact_base_phrase_matches(spark, tables, texts):
    expected = []
    for doc_id, text in texts.items():
        words = extract_words(text)
        matches = {
            i: label
            for phrase, label in BASE_LABELS.items()
            for i in range(len(words))
            if words[i : i + phrase.count(" ") + 1] == phrase.split()
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *position_bounds, labels))

    notices_df = queries.license_notices(spark, tables)
    assert_same_rows(notices_df.select(notices_df.columns[:6]), expected)
    assert {("mit",), ("cc-by,cc-by-nc",)} <= set(collect_rows(notices_df, "labels"))


def test_shards_cover_all_documents_and_respect_size_limit(spark, data_root):
    shards_df = queries.document_shards(spark, f"{data_root}/sf0.1")
    doc_ids = read_table(spark, f"{data_root}/sf0.1", "documents").select("doc_id")
    assert_same_rows(shards_df.select("doc_id"), doc_ids)
    sizes = collect_rows(shards_df.groupBy("shard", "shard_bytes").sum("n_bytes"))
    assert len(sizes) > 1 and all(
        reported == actual <= 16 * 2**20 for _, reported, actual in sizes
    )


def test_quality_predictions_match_labels(spark, tables):
    labels_df = read_table(spark, tables, "labels")
    predictions_df = queries.quality_scores(spark, tables).join(labels_df, "doc_id")
    confusion_matrix = Counter(collect_rows(predictions_df, "quality", "keep"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels_df = read_table(spark, tables, "labels")
    predictions_df = queries.toxicity_scores(spark, tables).join(labels_df, "doc_id")
    rows = collect_rows(predictions_df, "doc_id", "held_out", "toxic", "predicted")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in rows
    )

    confusion_matrix = Counter(
        (toxic, predicted) for _, held_out, toxic, predicted in rows if held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
