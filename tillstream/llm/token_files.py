"""Store a tokenized corpus as a single Simple-8b stream ordered by ``doc_id``.

The ``segments`` directory has one file per ``doc_id`` range. Each row holds a ``payload`` of a few
megabytes, plus the ``doc_ids`` and ``lengths`` of the complete documents it contains. Files are
uncompressed Parquet, so Spark can commit them on any file system and task retries leave no partial
output. The ``index`` directory records each file's offset in the stream and is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm import simple8b
from tillstream.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_text_batches,
)
from tillstream.llm.frames import broadcast_if_small, select_texts
from tillstream.llm.tokenizing import SharedTokenizer

_SEGMENT_SCHEMA = pa.schema(
    {
        "file": pa.int32(),
        "start_in_file": pa.int64(),
        "n_ids": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "payload": pa.binary(),
    }
)
# By default, Parquet only checks page and row group sizes after 100 rows.
_LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs_df: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each full text, append ``end_id``, and write the result to the new directory ``path``.

    Null or empty text encodes to just ``end_id``, and a very long text produces a larger segment.
    All rows are written: null ``doc_id`` values sort first, and duplicates are ordered by text hash.
    Other columns are ignored, and empty input produces an empty stream.
    """
    spark = docs_df.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        file_id = TaskContext.get().partitionId()
        start_in_file = 0
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.encode(batch["text"], end_id)
            first_doc_id, last_doc_id = pc.min_max(batch["doc_id"]).as_py().values()
            contents = (
                batch["doc_id"].to_pylist(),
                np.diff(offsets),
                simple8b.encode(ids),
            )
            segment = (
                file_id,
                start_in_file,
                len(ids),
                first_doc_id,
                last_doc_id,
                *contents,
            )
            yield pa.record_batch([[value] for value in segment], _SEGMENT_SCHEMA)
            start_in_file += len(ids)

    sort_keys = ["doc_id", "text_hash"]
    texts_df = select_texts(docs_df).withColumn("text_hash", xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    segments_df = sorted_df.mapInArrow(
        encode_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    segments_df.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(f"{path}/segments")

    file_sizes_df = (
        _read_segments(spark, path).groupBy("file").agg(F.sum("n_ids").alias("n_ids"))
    )
    # An unpartitioned window is safe: there is one row per file, so at most one per shuffle partition.
    file_start = F.sum("n_ids").over(Window.orderBy("file")) - col("n_ids")
    file_sizes_df.select("file", file_start.alias("file_start")).write.parquet(
        f"{path}/index"
    )


def read_token_files(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, and token ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, ready for a data loader. If given,
    ``doc_id_range`` limits the read to that inclusive range, and only the matching blocks are decoded.
    """

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, lengths, payload, segment_start in zip(
                *batch.columns, strict=True
            ):
                start_row, stop_row = _find_row_range(doc_ids.values, doc_id_range)
                offsets = lengths_to_offsets(lengths.values.to_numpy())[
                    start_row : stop_row + 1
                ]
                ids = simple8b.decode(payload.as_py(), offsets[0], offsets[-1]).astype(
                    "<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[start_row:stop_row],
                        "start": segment_start.as_py() + offsets[:-1],
                        "ids": to_binary_array(ids, 4 * (offsets - offsets[0])).cast(
                            pa.binary()
                        ),
                    }
                )

    segments_df = _read_segments(spark, path)
    if doc_id_range:
        min_doc_id, max_doc_id = doc_id_range
        segments_df = segments_df.where(
            (col("last_doc_id") >= min_doc_id) & (col("first_doc_id") <= max_doc_id)
        )
    index_df = spark.read.schema("file int, file_start bigint").parquet(f"{path}/index")
    start_col = (col("file_start") + col("start_in_file")).alias("start")
    return (
        segments_df.join(broadcast_if_small(index_df), "file")
        .select("doc_ids", "lengths", "payload", start_col)
        .mapInArrow(decode_segments, "doc_id bigint, start bigint, ids binary")
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )


def _find_row_range(
    doc_ids: pa.Array, doc_id_range: tuple[int, int] | None
) -> tuple[int, int]:
    if not doc_id_range:
        return 0, len(doc_ids)
    non_null_ids = doc_ids.drop_null().to_numpy()
    start = non_null_ids.searchsorted(doc_id_range[0])
    stop = non_null_ids.searchsorted(doc_id_range[1], side="right")
    return doc_ids.null_count + int(start), doc_ids.null_count + int(max(start, stop))
