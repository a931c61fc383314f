"""Run a pretrained tokenizer with a word-level cache, producing identical ids several times faster.

A BPE tokenizer never merges across pre-tokenization boundaries. Texts are split at a subset of
those boundaries, and each distinct word is encoded only once.
"""

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstream.llm.arrays import (
    to_binary_array,
    byte_mask,
    flatten_bytes,
    split_by_offsets,
)

_ID = np.dtype("<i4")
_MAX_FILE_BYTES = 64 * 2**20
_MEMO_BYTES = 48 * 2**20

_ACCENTED = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD = f"^ ?[A-Za-z{_ACCENTED}]+$"
_PROBES = (
    "It's a Test, isn't it?!  Yes.\n\n  Two\tlines; e.g. well-known (ÉTÉ) 12345 x_y.z\r\nend \n",
    " straße: ΟΔΟΣ İ. e\u0301, \xa0 \u0301a\u3000 中文。 \U0001f642 a@b $5 \n b",
)


class WordEncoder:
    """Caching encoder that matches the tokenizer, without truncation, padding or added special tokens.

    If the tokenizer merges across words or marks the start of a text, each text is treated as a
    single word.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = self._known_ids = pa.array([], pa.large_binary())

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved_chars = set("".join(token.content for token in added_tokens))
        self._gaps = byte_mask(map(ord, set(" \n") - reserved_chars))
        self._marks = byte_mask(map(ord, set(string.punctuation) - reserved_chars))
        self._spelling = [
            self._as_the_model_sees(chr(code_point)) for code_point in range(256)
        ]
        self._spelling[ord("\n")] = "\n"

        probes = [
            *_PROBES,
            " ".join(f"a\n\n{token.content} b" for token in added_tokens),
        ]
        self._by_words = True
        encoded_probes = split_by_offsets(*self.encode(pa.array(probes)))
        self._by_words = [ids.tolist() for ids in encoded_probes] == list(
            map(self._encode_fully, probes)
        )
        self._remember_only(0)

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts losslessly into words, returning the words and each text's word offsets.

        Splits occur before whitespace that follows non-whitespace, and between a Latin letter and
        punctuation.
        """
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            candidates = np.flatnonzero((self._gaps | self._marks)[data])
            padded = np.concatenate([np.zeros(3, np.uint8), data])
            prev3 = padded[candidates]
            prev2 = padded[1:][candidates]
            prev1 = padded[2:][candidates]
            # In UTF-8, non-ASCII whitespace has a lead byte of C2 or E1 to E3.
            maybe_after_space = (
                (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
            )
            after_accented = (prev2 == 0xC3) & byte_mask(_ACCENTED.encode()[1::2])[
                prev1
            ]
            after_letter = (
                byte_mask(string.ascii_letters.encode())[prev1] | after_accented
            )
            is_boundary[candidates] = after_letter | (
                self._gaps[data[candidates]] & ~maybe_after_space
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, text_offsets
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word from :meth:`split` into token ids, stored as little-endian 32-bit integers.

        Plain words skip the normalizer and pre-tokenizer and go directly to the BPE model.
        """
        texts = words.cast(pa.large_string())
        is_plain = pc.and_(pc.match_substring_regex(texts, _PLAIN_WORD), self._by_words)
        plain_words, other_words = (
            texts.filter(mask).to_numpy(zero_copy_only=False).tolist()
            for mask in (is_plain, pc.invert(is_plain))
        )
        model_inputs = (
            "\n".join([*plain_words, ""]).translate(self._spelling).split("\n")[:-1]
        )

        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, model_inputs):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        for text in other_words:
            ids += self._encode_fully(text)
            offsets.append(len(ids))
        encoded_plain_first = to_binary_array(
            np.array(ids, _ID), _ID.itemsize * np.array(offsets)
        )
        return encoded_plain_first.take(
            np.argsort(pc.array_sort_indices(is_plain, order="descending"))
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if given."""
        words, word_offsets = self.split(texts)
        cache_indices = lookup_word_indices(self._known, words.dictionary)
        uncached_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(uncached_words)
        )
        self._known = pa.concat_arrays([self._known, uncached_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self.encode_words(uncached_words)]
        )
        ids, offsets = expand_words_to_ids(
            self._known_ids.take(cache_indices), words.indices, word_offsets
        )

        while self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            # Evict the newer half of the cache, since words seen first tend to be the most frequent.
            self._remember_only(len(self._known) // 2)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_fully(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return text
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))

    def _remember_only(self, count: int) -> None:
        self._known, self._known_ids = self._known[:count], self._known_ids[:count]


class SharedTokenizer:
    """Broadcasts a tokenizer's JSON file to the executors after validating its size."""

    def __init__(self, spark: SparkSession, path: str):
        if os.path.getsize(path) > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer file")
        self._shared = spark.sparkContext.broadcast(
            {"file": Path(path).read_text("utf-8")}
        )

    def encoder(self) -> WordEncoder:
        """Return this worker's encoder, whose word cache is reused across tasks."""
        if "encoder" not in (worker_state := self._shared.value):
            worker_state["encoder"] = WordEncoder(worker_state["file"])
        return worker_state["encoder"]


def lookup_word_indices(table: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each of the distinct ``words`` in a much larger ``table``, or -1 if absent."""
    word_positions = pc.index_in(table, words).fill_null(-1).to_numpy()
    table_indices = np.full(len(words), -1)
    matched_rows = np.flatnonzero(word_positions >= 0)
    table_indices[word_positions[matched_rows]] = matched_rows
    return table_indices


def expand_words_to_ids(
    encoded_words: pa.Array,
    word_indices: np.ndarray | pa.Array,
    word_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand indices into ``encoded_words`` to token ids, and convert word offsets to token offsets."""
    data, byte_offsets = flatten_bytes(encoded_words.take(word_indices))
    return data.view(_ID), byte_offsets[word_offsets] // _ID.itemsize
