"""Encode a corpus by joining on its distinct words, and decode it with a token lookup table.

Each distinct word is encoded once. Word frequencies are heavily skewed, so the join has two parts.
A bounded number of the most frequent words is broadcast and joined map-side. Only occurrences of
the remaining words are shuffled, joined on the word and regrouped by document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    floor,
    length,
    lit,
    log2,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer, decoders

from tillstream.llm import arrays
from tillstream.llm.frames import materialize, select_texts, sanitized_text
from tillstream.llm.tokenizing import (
    SharedTokenizer,
    expand_words_to_ids,
    lookup_word_indices,
)
from tillstream.session import get_shared_dir, new_work_dir
from tillstream.sources.storage import scratch_folder

_MAX_COMMON_WORD_LENGTH = 32
_RARE_WORD_INDEX = 0
_ROW_KEY = ["known_id", "text_hash"]
_SLICE_WORDS = 2**18


def build_word_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``word`` as UTF-8 bytes, with its ``count`` and token ``ids``.

    The ids are packed as little-endian 32-bit integers. Null and empty texts contribute no words.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in arrays.slice_text_batches(batches):
            words, _ = encoder.split(batch["text"])
            counts = np.bincount(words.indices.to_numpy())
            yield pa.record_batch(
                {"word": words.dictionary.cast(pa.binary()), "count": counts}
            )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in batches:
            yield batch.append_column(
                "ids", encoder.encode_words(batch["word"]).cast(pa.binary())
            )

    return (
        docs.select(sanitized_text())
        .mapInArrow(count_words, "word binary, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(encode_words, "word binary, count bigint, ids binary")
    )


def encode_documents(
    docs: DataFrame, tokenizer_path: str, max_common_words: int = 2**19
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, adding no special tokens.

    Up to ``max_common_words`` short words are broadcast; this limit never affects the result.
    A null or empty text yields no ids. Every input row produces an output row, including duplicates
    and rows with a null id. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    texts = select_texts(docs).withColumns(
        {"known_id": coalesce("doc_id", lit(0)), "text_hash": xxhash64("text")}
    )
    with scratch_folder(spark, get_shared_dir(spark)) as scratch_dir:
        word_table = materialize(build_word_table(texts, tokenizer_path), scratch_dir)
        common_words = spark.sparkContext.broadcast(
            _select_common_words(word_table, max_common_words)
        )
        rare_df = materialize(
            _encode_rare_words(texts, word_table, tokenizer, common_words),
            new_work_dir(spark, "rare-words"),
        )

    @arrow_udf("array<int>")
    def assemble_token_ids(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        common_ids = [
            pa.array([b""]),
            *common_words.value["ids"].cast(pa.binary()).chunks,
        ]
        decompress = zstandard.ZstdDecompressor().decompress
        for columns in batches:
            full_batch = pa.record_batch(list(columns), input_cols)
            for batch in arrays.slice_batch(
                full_batch, full_batch["n_words"], _SLICE_WORDS
            ):
                indices_per_doc = [
                    _from_byte_planes(decompress(blob))
                    for blob in batch["outline"].to_pylist()
                ]
                indices = np.concatenate(indices_per_doc)
                rare_ids = batch["rare_ids"].flatten().cast(pa.binary())
                indices[indices == _RARE_WORD_INDEX] = (
                    1 + common_words.value.num_rows + np.arange(len(rare_ids))
                )
                offsets = arrays.lengths_to_offsets(batch["n_words"].to_numpy())
                ids = expand_words_to_ids(
                    pa.concat_arrays([*common_ids, rare_ids]), indices, offsets
                )
                yield arrays.to_list_array(*ids)

    # A scalar UDF can share its Python worker with a downstream UDF that consumes the ids.
    input_cols = ["n_words", "outline", "rare_ids"]
    joined_df = _compress_word_indices(texts, tokenizer, common_words).join(
        rare_df.hint("merge"), _ROW_KEY, "left"
    )
    return joined_df.select("doc_id", assemble_token_ids(*input_cols).alias("ids"))


def build_piece_table(tokenizer_path: str) -> pa.Table:
    """Return a table mapping each ``id`` of a byte-level tokenizer to its raw bytes, ``piece``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError(
            "only the ids of a byte-level tokenizer can be turned back into text"
        )
    # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onward.
    remapped_bytes = [
        code for code in range(256) if code == 0x20 or not chr(code).isprintable()
    ]
    char_to_byte = {
        chr(code): code for code in range(256) if code not in remapped_bytes
    }
    char_to_byte |= {chr(0x100 + i): code for i, code in enumerate(remapped_bytes)}

    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if set(token) <= char_to_byte.keys()
            else token.encode()
        )
        for token in vocabulary
    ]
    return pa.table({"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces})


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``, including special tokens.

    The piece table is bounded by the vocabulary size, so it is broadcast and joined map-side.
    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. Every input row
    produces an output row, other columns are ignored, and empty input gives empty output.
    """
    piece_table = encoded_df.sparkSession.sparkContext.broadcast(
        build_piece_table(tokenizer_path)
    )

    @arrow_udf("ids array<int>, text string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab_ids, vocab_pieces = (
            column.combine_chunks() for column in piece_table.value.columns
        )
        for id_lists in batches:
            lengths = pc.list_value_length(id_lists)
            for batch in arrays.slice_batch(
                pa.record_batch({"ids": id_lists}), lengths, _SLICE_WORDS
            ):
                ids = pa.concat_arrays([batch["ids"]])
                pieces = vocab_pieces.take(
                    pc.index_in(ids.flatten(), vocab_ids)
                ).fill_null(b"")
                data, byte_offsets = arrays.flatten_bytes(pieces)
                doc_bytes = arrays.split_by_offsets(
                    data, byte_offsets[arrays.flat_values(ids)[1]]
                )
                texts = pa.array(
                    [text.tobytes().decode(errors="replace") for text in doc_bytes]
                )
                yield pa.StructArray.from_arrays([ids, texts], ["ids", "text"])

    decoded_struct = decode_ids(col("ids").cast("array<int>")).alias("both")
    return encoded_df.select(col("doc_id").cast("bigint"), decoded_struct).select(
        "doc_id", "both.*"
    )


def _select_common_words(word_table: DataFrame, limit: int) -> pa.Table:
    """Return all short words above a count cutoff, at most ``limit``, most frequent first."""
    short_words = word_table.filter(length("word") <= _MAX_COMMON_WORD_LENGTH)
    tier = floor(4 * log2("count"))
    # Counts are 64-bit integers, so there are at most 256 tiers.
    tier_sizes = (
        short_words.groupBy(tier.alias("tier")).count().orderBy(desc("tier")).take(256)
    )
    running_totals = np.cumsum([size for _, size in tier_sizes])
    selected_tiers = [
        tier_id
        for (tier_id, _), total in zip(tier_sizes, running_totals, strict=True)
        if total <= limit
    ]
    common_words = (
        short_words.filter(tier.isin(selected_tiers))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return common_words.select(["word", "ids"]).combine_chunks()


def _index_words(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    common_words: Broadcast,
) -> Iterator[tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray, np.ndarray]]:
    """Yield each batch with its words, their 1-based common-word indices, and its row offsets."""
    encoder = tokenizer.encoder()
    lookup_table = common_words.value["word"].cast(pa.large_binary())
    for batch in arrays.slice_text_batches(batches):
        words, offsets = encoder.split(batch["text"])
        indices = (lookup_word_indices(lookup_table, words.dictionary) + 1).astype(
            "<u4"
        )
        yield batch, words, indices[words.indices.to_numpy()], offsets


def _encode_rare_words(
    texts: DataFrame,
    word_table: DataFrame,
    tokenizer: SharedTokenizer,
    common_words: Broadcast,
) -> DataFrame:
    """For each text containing rare words, return their token ids ordered by position."""

    def find_rare_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words, indices, offsets in _index_words(
            batches, tokenizer, common_words
        ):
            positions = np.flatnonzero(indices == _RARE_WORD_INDEX)
            row_indices = np.searchsorted(offsets, positions, side="right") - 1
            occurrences = batch.select(_ROW_KEY).take(row_indices)
            occurrences = occurrences.append_column(
                "position", pa.array(positions - offsets[row_indices], pa.int32())
            )
            yield occurrences.append_column(
                "word", words.take(positions).dictionary_decode().cast(pa.binary())
            )

    sorted_by_position = sort_array(collect_set(struct("position", "ids")))
    return (
        texts.mapInArrow(
            find_rare_occurrences,
            "known_id bigint, text_hash bigint, position int, word binary",
        )
        .join(word_table.select("word", "ids"), "word")
        .repartition(*_ROW_KEY)
        .groupBy(*_ROW_KEY)
        .agg(sorted_by_position["ids"].alias("rare_ids"))
    )


def _compress_word_indices(
    texts: DataFrame, tokenizer: SharedTokenizer, common_words: Broadcast
) -> DataFrame:
    """Replace each text with its compressed word indices, cutting the shuffle size to a third."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch, _, indices, offsets in _index_words(
            batches, tokenizer, common_words
        ):
            blobs = [
                compress(_to_byte_planes(doc_indices))
                for doc_indices in arrays.split_by_offsets(indices, offsets)
            ]
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column("outline", pa.array(blobs))

    schema = "doc_id bigint, known_id bigint, text_hash bigint, n_words bigint, outline binary"
    return texts.mapInArrow(compress_batches, schema)


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle the values (all first bytes, then all second bytes, ...) to compress better."""
    return values.view(np.uint8).reshape(-1, 4).tobytes(order="F")


def _from_byte_planes(planes: bytes) -> np.ndarray:
    interleaved = np.frombuffer(planes, np.uint8).reshape(4, -1).tobytes(order="F")
    return np.frombuffer(interleaved, "<u4")
