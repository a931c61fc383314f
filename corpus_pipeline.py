"""Build training sequences from raw documents: filter by quality and toxicity, deduplicate, pack.

Each stage consumes the output of the previous one. The classifiers are trained on the ``documents``
and ``labels`` tables in the data directory. Every stage except the last returns a subset of its
input rows with all columns preserved. Null text is treated as an empty string, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from tillstream.llm.frames import (
    broadcast_if_small,
    read_table,
    materialize,
    unpack_row_struct,
)
from tillstream.llm.jaccard import find_similar_groups
from tillstream.llm.packing import pack_documents
from tillstream.llm.quality import score_quality, train_quality_model
from tillstream.llm.queries import BYTE_TOKENIZER, resolve_tokenizer_path
from tillstream.llm.toxicity import score_toxicity, train_toxicity_model
from tillstream.operators.ranking import top_n_per_group
from tillstream.session import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every ``doc_id`` that has a row rejected by the quality classifier, and null ids."""
    model = train_quality_model(*_read_training_tables(spark, sf_dir))
    scored_df = score_quality(docs, model, host=col("source"), path=col("lang"))
    rejected_ids = materialize(
        scored_df.filter(~col("keep")).select("doc_id"), new_work_dir(spark, "rejected")
    )
    filtered_df = docs.dropna(subset="doc_id").join(
        broadcast_if_small(rejected_ids), "doc_id", "left_anti"
    )
    return filtered_df.to(docs.schema)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is classified as toxic."""
    model = train_toxicity_model(*_read_training_tables(spark, sf_dir))
    scored_df = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return unpack_row_struct(scored_df.filter(~col("toxic")), {})


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id``.

    Groups are connected components of documents whose five-word shingles have a Jaccard similarity
    of at least 0.8.
    """
    groups_df = find_similar_groups(docs, threshold=0.8, shingle_words=5)
    duplicate_ids = groups_df.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    rows_df = docs.dropna(subset="doc_id").select("doc_id", struct("*").alias("row"))
    canonical_df = rows_df.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    return unpack_row_struct(
        top_n_per_group(canonical_df, ["doc_id"], [xxhash64("row.text")], 1), {}
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, each with its piece metadata."""
    return pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared work directory."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def _read_training_tables(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
