"""Queries that run each corpus operator on a directory of tables and return compact, auditable results.

For operators that produce token ids or text, the query returns checksums instead.
"""

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    sha2,
    size,
    to_json,
)

from tillstream.llm.arrays import lengths_to_offsets, flat_values, split_by_offsets
from tillstream.llm.bpe import decode_documents, encode_documents
from tillstream.llm.frames import read_table
from tillstream.llm.jaccard import find_similar_groups
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.packing import pack_documents
from tillstream.llm.quality import score_quality, train_quality_model
from tillstream.llm.sharding import write_shards
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.top_k import quantize, top_k
from tillstream.llm.toxicity import score_toxicity, train_toxicity_model
from tillstream.session import new_work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

_BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "name the folder with the tokenizer files, or set TOKENIZER_DIR to it"
        )
    return os.path.join(folder, name)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each piece."""

    def explode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            sequence_ids = batch["sequence_id"].take(
                batch["pieces"].value_parent_indices()
            )
            checksums = _compute_checksums(
                flat_values(batch["ids"])[0],
                lengths_to_offsets(pieces["length"].to_numpy()),
            )
            yield pieces.add_column(3, "ids_crc32", checksums).add_column(
                5, "sequence_id", sequence_ids
            )

    docs_df = read_table(spark, data_dir, "documents")
    sequences_df = pack_documents(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return sequences_df.mapInArrow(
        explode_pieces, ", ".join(f"{name} bigint" for name in columns)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents, using ``source`` as the host and ``lang`` as the path."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs_df, read_table(spark, data_dir, "labels"))
    return score_quality(docs_df, model, host=col("source"), path=col("lang"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for license notices and count exact matches of the three base phrases."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*_BASE_PHRASES),
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        array_join(array_sort(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        to_json("notices").alias("notices"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode all documents, returning digests of the token ids and the decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    encoded_df = encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return decode_documents(encoded_df, tokenizer_path).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all documents to shards of at most 16 MiB of text and return the shard assignments."""
    docs_df = read_table(spark, data_dir, "documents")
    shards_df = write_shards(docs_df, store_dir or new_work_dir(spark, "shards"))
    return shards_df.select(
        "doc_id", "n_bytes", "shard", "depth", "shard_bytes", "oversized"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbors of every 50th embedding by quantized inner product."""
    vector = quantize(col("embedding"), 256).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of all documents, holding 25% out of training for evaluation."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs_df, labels_df.filter(~_is_held_out()))
    return score_toxicity(docs_df.select("doc_id", "text"), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        col("toxic").cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.9 on 3-word shingles."""
    return find_similar_groups(
        read_table(spark, data_dir, "documents"), threshold=0.9, shingle_words=3
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to Simple-8b token files, then read them back and summarize each document."""
    output_path = store_dir or new_work_dir(spark, "tokens")
    docs_df = read_table(spark, data_dir, "documents")
    write_token_files(
        docs_df,
        output_path,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
    )
    return read_token_files(spark, output_path).select(
        "doc_id",
        "start",
        floor(length("ids") / 4).alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the CRC-32 of each slice of ``ids``, serialized as little-endian 32-bit integers."""
    return pa.array(
        map(zlib.crc32, split_by_offsets(ids.astype("<i4", copy=False), offsets)),
        pa.int64(),
    )
