import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    encode_with_library,
    library_tokenizer,
)
from tests.support import collect_rows
from tillstream.llm.bpe import decode_documents, encode_documents, build_word_table
from tillstream.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)

ENCODED_SCHEMA = "doc_id bigint, ids array<int>, text string"


@pytest.mark.parametrize("common_words", [0, 200, 10**6])
def test_encoding_matches_library_tokenizer_and_round_trips(spark, common_words):
    rows = [
        *make_edge_case_rows(),
        (50, "the same id with another text"),
        (0, "one"),
        (None, "one"),
    ]
    docs = documents(spark, rows, "word", "ids", "text_hash")
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    decoded_rows = collect_rows(
        decode_documents(encode_documents(docs, path, common_words), path)
    )
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in decoded_rows
    ) == Counter(
        (doc_id, tuple(encode_with_library(BYTE_TOKENIZER, text)), text or "")
        for doc_id, text in rows
    )


def test_round_trip_uses_one_python_worker_per_task(spark, capsys):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    decode_documents(
        encode_documents(documents(spark, [(1, "a")]), path), path
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == plan.count("decoded(filled_in(") == 1


def test_word_table_has_one_row_per_word(spark):
    docs = documents(spark, [(1, "to be, to be"), (2, "not to be"), (3, None)])
    word_counts = collect_rows(
        build_word_table(docs, resolve_tokenizer_path(BYTE_TOKENIZER)), "word", "count"
    )
    assert sorted(word_counts) == [
        (b" be", 3),
        (b" to", 2),
        (b",", 1),
        (b"not", 1),
        (b"to", 1),
    ]


def test_decoding_arbitrary_ids_matches_library_tokenizer(spark):
    rng = random.Random(1)
    tokenizer = library_tokenizer(BYTE_TOKENIZER)
    invalid_utf8_ids = [rng.choices(range(256), k=30) for _ in range(50)]
    id_lists = [list(range(50_260)), *invalid_utf8_ids, [], None, [64, None, 65]]
    encoded_df = spark.createDataFrame(
        [(1, ids, "in the way") for ids in id_lists], ENCODED_SCHEMA
    )
    decoded_df = decode_documents(encoded_df, resolve_tokenizer_path(BYTE_TOKENIZER))
    for ids, text in collect_rows(decoded_df, "ids", "text"):
        non_null_ids = [token_id for token_id in ids or [] if token_id is not None]
        assert text == tokenizer.decode(non_null_ids, skip_special_tokens=False)


def test_lossy_tokenizer_encodes_but_raises_on_decode(spark):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    text = "Lower  CASE, only"
    encoded_df = encode_documents(documents(spark, [(1, text)]), path)
    assert collect_rows(encoded_df) == [(1, encode_with_library(WORD_TOKENIZER, text))]
    with pytest.raises(ValueError, match="byte-level"):
        decode_documents(encoded_df, path)


def test_empty_input_returns_no_rows(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert (
        decode_documents(encode_documents(documents(spark, []), path), path).count()
        == 0
    )
