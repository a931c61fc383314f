"""Group documents with similar word shingle sets, using an exact similarity join on parity sketches.

1. Identical sets are deduplicated, and later steps process one representative document per set.
2. Sketches are joined on equal segments within a size band. A set that may differ from a match in
   ``d`` tokens is indexed by only its ``d + 1`` rarest segments, since a match must share one.
3. Each set is compared with two anchors from its buckets, linking near-duplicates in linear time.
4. In buckets that still span several components, all cross-component pairs are compared in tiles of
   bounded size.

Sketch distance prunes most pairs before they are materialized as rows. The remaining candidates are
verified on their actual shingles. Only already connected pairs are skipped, so no link is lost.
"""

import sys
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm import arrays, parity
from tillstream.llm.frames import broadcast_if_small, materialize, select_texts
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import lookup_join
from tillstream.session import get_shared_dir, new_work_dir
from tillstream.sources.batch_log import create_empty_df
from tillstream.sources.storage import scratch_folder

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "size": pa.int64(),
        "band": pa.int64(),
        "limit": pa.int64(),
        "width": pa.int64(),
        "segments": pa.list_(pa.int64()),
    }
)
_PAIRS_SCHEMA = "source bigint, target bigint"
_FOLDED_SKETCH_WORDS = 64
_WORDS_PER_CHUNK = 2**20
_INITIAL_NEIGHBORS = 2


def find_similar_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_rows: int = 512,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``component_size``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    shingles of ``shingle_words`` words, or a single shingle if the text is shorter. Two documents
    are linked if their Jaccard similarity is at least ``threshold``, and each component is labelled
    with its smallest id. The join is exact for any threshold, and efficient from 0.75 up.

    Null and blank texts have an empty set and no links. Long texts are not truncated. Duplicate rows
    count once, and rows with a null id are dropped. An id with several texts is one document, linked
    through any of them, with the size of the largest. Other columns are ignored, and empty input
    gives empty output.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, get_shared_dir(spark)) as scratch_dir:
        similarity_join = _SimilarityJoin(docs, threshold, shingle_words, scratch_dir)
        postings, folded_sketches = similarity_join.postings, similarity_join.folded
        edges = similarity_join.copies.drop("digest").union(
            similarity_join.verified(_generate_anchor_pairs(postings, folded_sketches))
        )
        components = materialize(connected_components(edges), scratch_dir)
        max_neighbors, has_more = _INITIAL_NEIGHBORS, True
        while has_more:
            postings = materialize(
                _filter_mixed_buckets(postings, components), scratch_dir
            )
            candidates = materialize(
                _generate_tile_pairs(
                    postings, folded_sketches, tile_rows, max_neighbors
                ),
                scratch_dir,
            )
            has_more = candidates.agg(F.max("has_more")).first()[0]
            if (
                has_more is not None
                and not (new_edges := similarity_join.verified(candidates)).isEmpty()
            ):
                edges = edges.union(new_edges)
                components = materialize(connected_components(edges), scratch_dir)
            max_neighbors *= 16
        groups = _label_components_by_min_id(similarity_join.sketches, components)
        return materialize(groups, new_work_dir(spark, "groups"))


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_rows: int = 512,
) -> DataFrame:
    """Return every link of :func:`find_similar_groups` as ``source`` and the smaller id ``target``.

    Among documents with identical sets, the smallest id is the representative. Each of the others
    has one link to it, marked ``is_copy``, and implicitly shares its other links. Edge cases are
    handled as in :func:`find_similar_groups`. The output is quadratic in the size of a
    near-duplicate cluster, so prefer the groups unless you need the individual pairs.
    """
    spark = docs.sparkSession
    edge_cols = ["source", "target"]
    with scratch_folder(spark, get_shared_dir(spark)) as scratch_dir:
        similarity_join = _SimilarityJoin(docs, threshold, shingle_words, scratch_dir)
        postings = materialize(
            _filter_mixed_buckets(
                similarity_join.postings, create_empty_df(spark, _PAIRS_SCHEMA)
            ),
            scratch_dir,
        )
        candidates = _generate_tile_pairs(
            postings, similarity_join.folded, tile_rows, partners=sys.maxsize
        )
        edges = similarity_join.verified(
            candidates.select(greatest(*edge_cols), least(*edge_cols)).toDF(*edge_cols)
        )
        duplicate_edges = similarity_join.copies.select(
            *edge_cols, lit(True).alias("is_copy")
        )
        return materialize(
            duplicate_edges.union(edges.select(*edge_cols, lit(False))),
            new_work_dir(spark, "links"),
        )


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    )


class _SimilarityJoin:
    """Intermediate tables of a similarity join, materialized in ``scratch_dir``.

    ``sketches`` covers every document and ``copies`` links exact duplicates. ``postings`` and the
    ``folded`` sketches cover only the deduplicated sets that may have a match.
    """

    def __init__(
        self, docs: DataFrame, threshold: float, shingle_words: int, scratch_dir: str
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie above 0 and up to 1, and shingles need words"
            )
        self._threshold = Fraction(str(threshold))
        self._shingle_words = shingle_words
        self._scratch = scratch_dir

        texts = select_texts(docs).where(col("doc_id").isNotNull())
        self.sketches = materialize(self._sketch(texts), scratch_dir)
        self.copies = materialize(_copies(self.sketches), scratch_dir)
        duplicate_keys = broadcast_if_small(
            self.copies.select(col("source").alias("doc_id"), "digest")
        )
        unique_sketches = self.sketches.join(
            duplicate_keys, ["doc_id", "digest"], "left_anti"
        )

        self.postings = materialize(
            self._post(unique_sketches.where(col("limit") > 0)), scratch_dir
        )
        candidate_ids = broadcast_if_small(
            materialize(self.postings.select("doc_id").distinct(), scratch_dir)
        )
        self.folded = materialize(
            _fold_sketches(unique_sketches.join(candidate_ids, "doc_id", "left_semi")),
            scratch_dir,
        )
        self._texts = materialize(
            texts.join(candidate_ids, "doc_id", "left_semi").distinct(), scratch_dir
        )

    def _sketch(self, texts: DataFrame) -> DataFrame:
        """Return one sketch per set and band. A match may differ in ``limit`` of ``width`` segments."""
        bands = parity.SizeBands(self._threshold)
        position_weights = (
            arrays.hash_words(pa.array(map(str, range(self._shingle_words)))) | 1
        )

        def sketch_document(doc_id: int, word_hashes: np.ndarray) -> Iterator[tuple]:
            tokens, digest = word_hashes, None
            if len(word_hashes):
                hashes = np.sort(
                    np.correlate(word_hashes, position_weights[: len(word_hashes)])
                )
                tokens = hashes[np.append(True, hashes[1:] != hashes[:-1])]
                digest = xxhash.xxh3_128_digest(tokens)
            for band in bands.bands(size := len(tokens)):
                limit = bands.limit(size, band)
                width = bands.segments(band)
                yield doc_id, digest, size, band, limit, width, parity.sketch(
                    tokens, width
                )

        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_text_batches(batches):
                lowercased = pc.ascii_lower(batch["text"])
                words, offsets = arrays.split_words(lowercased, arrays.WHITESPACE)
                hashes = arrays.hash_words(words.dictionary)[words.indices.to_numpy()]
                rows = map(
                    sketch_document,
                    batch["doc_id"].to_pylist(),
                    arrays.split_by_offsets(hashes, offsets),
                )
                yield pa.record_batch(
                    list(zip(*chain(*rows), strict=True)), _SKETCH_SCHEMA
                )

        return texts.mapInArrow(sketch_batches, from_arrow_schema(_SKETCH_SCHEMA))

    def _post(self, sketches: DataFrame) -> DataFrame:
        """Build postings, by bucket ``key``, for each set's rarest segments that another set shares.

        ``novelty`` is the fraction of the set's segments that are unique to it.
        """
        segment_hash = xxhash64("band", "pos", "col").bitwiseAND(-parity.NUM_BANDS)
        segment_keys = sketches.select("doc_id", "band", posexplode("segments")).select(
            (segment_hash + col("band")).alias("key"), "doc_id"
        )
        shared_keys = materialize(
            segment_keys.groupBy("key").count().where(col("count") > 1), self._scratch
        )
        sketch_params = sketches.groupBy("doc_id", "band", "width").agg(
            F.max("limit").alias("limit")
        )

        sketch_window = Window.partitionBy("doc_id", "band")
        frequency_rank = dense_rank().over(
            sketch_window.orderBy(desc("count"), desc("key"))
        )
        return (
            segment_keys.join(shared_keys.hint("shuffle_hash"), "key")
            .withColumn("band", pmod("key", lit(parity.NUM_BANDS)))
            .join(sketch_params, ["doc_id", "band"])
            .withColumn("novelty", 1 - count("*").over(sketch_window) / col("width"))
            .withColumn("is_rare", frequency_rank >= col("width") - col("limit"))
            .where("is_rare")
            .select("key", "doc_id", "band", "novelty")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold on their actual shingles, not just the hashes."""
        threshold = self._threshold
        shingle_words = self._shingle_words

        def is_similar(source_text: bytes, target_text: bytes) -> bool:
            source_set, target_set = (
                shingle_set(text, shingle_words) for text in (source_text, target_text)
            )
            overlap = len(source_set & target_set)
            return overlap > 0 and overlap >= threshold * (
                len(source_set) + len(target_set) - overlap
            )

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text_pairs = zip(
                    batch["source_text"], batch["target_text"], strict=True
                )
                mask = [
                    is_similar(source.as_py(), target.as_py())
                    for source, target in text_pairs
                ]
                yield batch.select(["source", "target"]).filter(
                    pa.array(mask, pa.bool_())
                )

        pairs = pairs.select("source", "target").distinct()
        texts = self._texts.select("doc_id", col("text").cast("binary"))
        for id_col in ("source", "target"):
            pairs = pairs.join(texts.toDF(id_col, f"{id_col}_text"), id_col)
        return materialize(
            pairs.mapInArrow(verify_batches, _PAIRS_SCHEMA), self._scratch
        )


def _copies(sketches: DataFrame) -> DataFrame:
    """Link each exact duplicate to the smallest id with the same shingle set."""
    digests = sketches.select("doc_id", "digest").dropna().distinct()
    representatives = digests.groupBy("digest").agg(F.min("doc_id").alias("target"))
    duplicates = lookup_join(digests, representatives, ["digest"]).where(
        col("doc_id") != col("target")
    )
    return duplicates.select(col("doc_id").alias("source"), "target", "digest")


def _fold_sketches(sketches: DataFrame) -> DataFrame:
    """XOR-fold sketches to a bounded size. The distance between them remains a lower bound."""

    def fold_word(start: Column) -> Column:
        indices = sequence(start, F.size("segments") - 1, lit(_FOLDED_SKETCH_WORDS))
        zero = lit(0).cast("bigint")
        return aggregate(
            indices, zero, lambda acc, i: acc.bitwiseXOR(get("segments", i))
        )

    start_indices = sequence(
        lit(0), least(F.size("segments"), lit(_FOLDED_SKETCH_WORDS)) - 1
    )
    bits = transform(start_indices, fold_word).alias("bits")
    return sketches.select("doc_id", "band", "limit", bits).distinct()


def _generate_anchor_pairs(
    postings: DataFrame, folded_sketches: DataFrame
) -> DataFrame:
    """Pair each set with two nearby anchors from its buckets: the least novel and a random one."""

    def filter_by_distance(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (source_bits, offsets), (target_bits, _) = map(
                arrays.flat_values, batch.select(["bits", "theirs"])
            )
            distance = arrays.sum_segments(
                parity.distance_lower_bounds(source_bits, target_bits), offsets
            )
            within_limit = batch.filter(distance <= batch["limit"].to_numpy())
            yield within_limit.select(["source", "target", "novelty"])

    def select_anchors(df: DataFrame, group_col: str, anchor_col: str) -> DataFrame:
        candidate = struct("novelty", col(anchor_col).alias("target"))
        anchors = array_distinct(
            array(F.min(candidate), min_by(candidate, xxhash64(anchor_col)))
        )
        return (
            df.groupBy(group_col)
            .agg(anchors.alias("both"))
            .select(group_col, inline("both"))
        )

    candidates = (
        lookup_join(
            postings.drop("novelty"), select_anchors(postings, "key", "doc_id"), ["key"]
        )
        .where(col("doc_id") != col("target"))
        .drop("key")
        .distinct()
        .join(folded_sketches, ["doc_id", "band"])
        .join(
            folded_sketches.drop("limit").toDF("target", "band", "theirs"),
            ["target", "band"],
        )
        .withColumnRenamed("doc_id", "source")
    )
    return select_anchors(
        candidates.mapInArrow(filter_by_distance, f"{_PAIRS_SCHEMA}, novelty double"),
        "source",
        "target",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined_df.withColumn("component", coalesce("component", "doc_id"))


def _filter_mixed_buckets(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Keep postings of buckets with ``members`` outside their largest (``main``) component."""
    labelled_postings = _with_component(
        postings.select("key", "doc_id", "band"), components
    )
    bucket_stats = (
        labelled_postings.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "component"))["component"].alias("main"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return lookup_join(
        labelled_postings, bucket_stats.where(col("outsiders") > 0), ["key"]
    )


def _generate_tile_pairs(
    postings: DataFrame, folded_sketches: DataFrame, tile_rows: int, partners: int
) -> DataFrame:
    """Pair each set outside its bucket's main component with its nearest cross-component neighbors.

    Each set gets at most ``partners`` neighbors per tile. ``has_more`` means the sketches allow
    further candidates, which the caller must request in another pass.
    """

    def assign_tiles(
        df: DataFrame, axis: str, count_col: str, other_axis: str, other_count_col: str
    ) -> DataFrame:
        tile_index = pmod(xxhash64("doc_id"), ceil(col(count_col) / tile_rows))
        other_indices = explode(
            sequence(lit(0), ceil(col(other_count_col) / tile_rows) - 1)
        )
        member = struct("doc_id", "component", "limit", "bits")
        return df.select(
            "key",
            tile_index.alias(axis),
            other_indices.alias(other_axis),
            member.alias(f"in_{axis}"),
        )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(batch["rows"], batch["columns"], strict=True)
            pairs = pa.Table.from_batches(
                chain(*(_find_nearest_neighbors(*tile, partners) for tile in tiles))
            )
            grouped_pairs = pairs.group_by(pairs.column_names, use_threads=False)
            yield from grouped_pairs.aggregate([]).to_batches()

    members = postings.join(folded_sketches, ["doc_id", "band"])
    non_main_members = members.where(col("component") != col("main"))
    return (
        assign_tiles(non_main_members, "row", "outsiders", "column", "members")
        .unionByName(
            assign_tiles(members, "column", "members", "row", "outsiders"), True
        )
        .groupBy("key", "row", "column")
        .agg(
            sort_array(collect_list("in_row")).alias("rows"),
            sort_array(collect_list("in_column")).alias("columns"),
        )
        .where((F.size("rows") > 0) & (F.size("columns") > 0))
        .mapInArrow(compare_tiles, f"{_PAIRS_SCHEMA}, has_more boolean")
    )


def _find_nearest_neighbors(
    sources: pa.ListScalar, targets: pa.ListScalar, partners: int
) -> Iterator[pa.RecordBatch]:
    def unpack_members(members: pa.ListScalar) -> list[np.ndarray]:
        *scalar_fields, bits = members.values.flatten()
        matrix = bits.flatten().to_numpy().reshape(len(bits), -1)
        return [*(field.to_numpy() for field in scalar_fields), matrix]

    source_ids, source_components, source_limits, source_bits = unpack_members(sources)
    target_ids, target_components, target_limits, target_bits = unpack_members(targets)
    chunk_size = max(_WORDS_PER_CHUNK // target_bits.size, 1)
    sentinel_distance = 2**31
    for start in range(0, len(source_ids), chunk_size):
        chunk = np.s_[start : start + chunk_size, None]
        distance = parity.distance_lower_bounds(source_bits[chunk], target_bits).sum(
            axis=2, dtype=np.int64
        )
        is_candidate = distance <= np.minimum(source_limits[chunk], target_limits)
        is_candidate &= source_components[chunk] != target_components
        nearest = np.where(is_candidate, distance, sentinel_distance).argsort(
            axis=1, kind="stable"
        )[:, :partners]
        row, rank = np.nonzero(np.take_along_axis(is_candidate, nearest, axis=1))
        yield pa.record_batch(
            {
                "source": source_ids[start + row],
                "target": target_ids[nearest[row, rank]],
                "has_more": is_candidate.sum(axis=1)[row] > partners,
            }
        )


def _label_components_by_min_id(
    sketches: DataFrame, components: DataFrame
) -> DataFrame:
    grouped = components.groupBy("component")
    component_stats = grouped.agg(F.min("node").alias("first"), count("*").alias("n"))
    labelled_docs = lookup_join(
        components, component_stats, ["component"]
    ).withColumnRenamed("node", "doc_id")
    shingle_counts = sketches.groupBy("doc_id").agg(F.max("size").alias("n_shingles"))
    return shingle_counts.join(labelled_docs, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("first", "doc_id").alias("component_id"),
        coalesce("n", lit(1)).alias("component_size"),
    )
