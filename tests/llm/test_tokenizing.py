import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import encode_with_library, prose
from tillstream.llm import arrays, tokenizing
from tillstream.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from tillstream.llm.tokenizing import WordEncoder

FRAGMENTS = [*" \n\t\r.,'|<-aZéßÿ×İ1\xa0\u2003\x85\u0301", "'s", "'ll", "the"]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.characters(codec="utf-8"),
    max_size=25,
).map("".join)


def read_tokenizer_json(name):
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def encoder_for(name):
    return WordEncoder(read_tokenizer_json(name))


def encode_to_lists(encoder, texts, end_id=None):
    ids_and_offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [ids.tolist() for ids in arrays.split_by_offsets(*ids_and_offsets)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=8))
def test_word_encoder_matches_library_tokenizer(name, texts):
    assert encode_to_lists(encoder_for(name), texts, 7) == [
        [*encode_with_library(name, text), 7] for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_splits_texts_into_words(name):
    words, offsets = encoder_for(name).split(pa.array(["Café, à  la\ncarte", "", "x"]))
    decoded_words = [word.decode() for word in words.to_pylist()]
    assert decoded_words == ["Café", ",", " à", "  la", "\ncarte", "x"]
    assert offsets.tolist() == [0, 5, 5, 6]


def test_prefix_space_tokenizer_falls_back_to_whole_text_encoding():
    config = json.loads(read_tokenizer_json(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "One,two\nthree"
    assert encode_to_lists(WordEncoder(json.dumps(config)), [text]) == [
        tokenizer.encode(text).ids
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 1000)
    for text in (prose(1, 200), prose(2, 200)):
        assert encode_to_lists(encoder_for(BYTE_TOKENIZER), [text]) == [
            encode_with_library(BYTE_TOKENIZER, text)
        ]


def test_batches_are_sliced_at_row_boundaries():
    texts = ["a" * 3_000_000, None, "b" * 9_000_000, "c", ""]
    batches = list(arrays.slice_text_batches([pa.record_batch({"text": texts})]))
    assert (
        len(batches) > 1
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_words_do_not_cross_text_boundaries(texts):
    words, offsets = arrays.split_words(
        pa.array(["skipped", *texts])[1:], arrays.WHITESPACE
    )
    assert arrays.split_by_offsets(words.to_pylist(), offsets) == [
        text.encode().split() for text in texts
    ]
