"""Exact Jaccard similarity self-join over text shingles, using signature trees.

A single tree over the whole corpus would have saturated bitmaps near its root. Instead, identical
shingle sets are deduplicated, sets that cannot match are pruned, and the rest are assigned to
blocks so that every matching pair shares a block. Trees over the stored bitmaps then split each
block into candidate clusters. Only the candidates' texts are shuffled, for a second, finer-grained
tree and exact verification.

For all functions: null or blank text has an empty shingle set and matches nothing. Texts are never
truncated. The similarity threshold is inclusive. Duplicate rows and rows with duplicate or null
ids are compared like any others. Empty input gives empty output, and only the `doc_id` and `text`
columns are used for matching.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.llm import arrays, shingles
from candlewick.llm.corpus import (
    document_key,
    pack_row,
    prefilter_by_bitmap,
    unpack_row,
    exclude_documents,
)
from candlewick.llm.shingles import SimilarityConfig
from candlewick.llm.signature_tree import (
    build_token_bitmap,
    generate_candidate_pairs,
    meets_jaccard_threshold,
    find_connected_components,
)
from candlewick.operators.components import connected_components
from candlewick.operators.lookups import broadcast_if_small, prevent_broadcast
from candlewick.operators.merge import deduplicate_by_key
from candlewick.session import materialize, repartition_across_cores, written_out
from candlewick.sources.folders import work_folder

# Blocks are split into chunks of about this many shingles. A task holds two chunks at a time.
SHINGLES_PER_CHUNK = 2_000_000
# Fixed cost added to each set's size, which also bounds the number of sets per chunk.
_SET_OVERHEAD = 500
_FINE_BITS_PER_SHINGLE = 16


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_shingles: int = SHINGLES_PER_CHUNK,
) -> DataFrame:
    """Return `doc` (see `document_key`), `n_shingles` and the near-duplicate cluster of each row.

    A cluster is a connected component of the similarity graph. It has `class_size` rows and is
    identified by `first`, the document with the smallest id (nulls last).
    """
    with work_folder(docs.sparkSession) as folder:
        join = _SimilarityJoin(docs, similarity, chunk_shingles, folder)
        roots = join.components().toDF("set_id", "root")
        members = materialize(
            join.rows.join(broadcast_if_small(roots), "set_id", "left").select(
                "doc", "size", coalesce("root", "set_id").alias("root")
            )
        )
    representative = F.min(struct(isnull("doc.doc_id"), "doc"))["doc"]
    clusters = members.groupBy("root").agg(
        representative.alias("first"), count("*").alias("rows")
    )
    return members.join(
        broadcast_if_small(clusters.where("rows > 1")), "root", "left"
    ).select(
        "doc",
        col("size").cast("long").alias("n_shingles"),
        coalesce("first", "doc").alias("first"),
        coalesce("rows", lit(1)).alias("class_size"),
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per cluster: its `first` document (see `cluster_near_duplicates`)."""
    clusters = cluster_near_duplicates(docs, similarity)
    duplicate_keys = materialize(
        clusters.groupBy("doc", (col("doc") == col("first")).alias("stays"))
        .count()
        .where(~col("stays") | (col("count") > 1))
    )
    unique_docs = exclude_documents(docs, document_key(), duplicate_keys)
    repeated_keys = duplicate_keys.where("stays").select("doc")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_rows = pack_row(docs, document_key()).join(
        broadcast_if_small(repeated_keys), "doc"
    )
    return unique_docs.union(
        unpack_row(
            deduplicate_by_key(repeated_rows, ["doc"], [xxhash64(to_json("row"))])
        )
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_shingles: int = SHINGLES_PER_CHUNK,
) -> DataFrame:
    """Return similar pairs as `left_id`, `right_id` and `jaccard`, for inspecting clusters.

    Documents with identical shingle sets are each paired with the smallest id among them, and only
    that id is paired with other sets. Many distinct near-duplicates still produce a very large
    number of pairs. To group documents, use `cluster_near_duplicates`, which needs only a few.
    """
    with work_folder(docs.sparkSession) as folder:
        join = _SimilarityJoin(docs, similarity, chunk_shingles, folder)
        members = materialize(join.rows.select("set_id", "doc.doc_id"))
        edges = materialize(join.all_links())
    representatives = materialize(
        members.groupBy("set_id").agg(F.min("doc_id").alias("left_id"))
    )
    duplicates = members.join(representatives, "set_id").where(
        ~col("doc_id").eqNullSafe(col("left_id"))
    )
    edges = edges.join(representatives.toDF("left", "one"), "left").join(
        representatives.toDF("right", "two"), "right"
    )
    sorted_ids = array_sort(array("one", "two"))
    return edges.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
    ).union(duplicates.select("left_id", "doc_id", lit(1.0)).distinct())


def count_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_shingles: int = SHINGLES_PER_CHUNK,
) -> DataFrame:
    """Return `doc` and `n_links`, the number of other rows it directly matches, for each row.

    This degree distinguishes central documents in a cluster from peripheral ones. Identical sets
    are counted without being paired, but every edge between distinct sets is enumerated, as in
    `find_similar_pairs`.
    """
    with work_folder(docs.sparkSession) as folder:
        join = _SimilarityJoin(docs, similarity, chunk_shingles, folder)
        members = materialize(join.rows.select("set_id", "doc"))
        edges = materialize(join.all_links())
    row_counts = materialize(members.groupBy("set_id").count())
    symmetric_edges = edges.select("left", "right").union(edges.select("right", "left"))
    neighbours = symmetric_edges.toDF("set_id", "other").join(
        prevent_broadcast(row_counts.toDF("other", "count")), "other"
    )
    degrees = (
        row_counts.unionByName(neighbours.drop("other"))
        .groupBy("set_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    with_degrees = members.join(
        broadcast_if_small(degrees.where("n_links > 0")), "set_id", "left"
    )
    return with_degrees.select("doc", zeroifnull("n_links").alias("n_links"))


class _SimilarityJoin:
    """State of a similarity self-join: signatures persisted in `folder`, and candidate blocks."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        chunk_shingles: int,
        folder: str,
    ):
        self._docs = docs.select(document_key(), make_valid_utf8("text").alias("text"))
        self._similarity = similarity
        self._chunk_shingles = chunk_shingles
        signatures = written_out(self._signed(), folder=f"{folder}/signatures")
        content_groups = (
            signatures.where("size > 0")
            .groupBy("content")
            .agg(F.min("number").alias("lowest"), count("*").alias("rows"))
        )
        # Every input row with its `set_id`: the lowest row number among rows with the same set.
        self.rows = signatures.join(
            broadcast_if_small(content_groups.where("rows > 1").drop("rows")),
            "content",
            "left",
        ).withColumn("set_id", coalesce("lowest", "number"))
        distinct_sets = self.rows.where("set_id = number AND size > 0")
        candidates = broadcast_if_small(_apply_prefix_filter(distinct_sets))
        self._sets = written_out(
            signatures.withColumnRenamed("number", "set_id").join(candidates, "set_id"),
            folder=f"{folder}/hopeful",
        )
        self._blocks = materialize(_blocks(self._sets))

    def components(self) -> DataFrame:
        """Return `(set_id, root)` for each set connected to one with a smaller id.

        In a large block, the first pass compares each chunk only with the chunk containing the
        block's representative set. This connects a large group of near-duplicates in linear time.
        The second pass compares sets still outside the block's largest component with all others.
        """
        first_pass = self._chunked(self._blocks.withColumn("is_open", lit(True)))
        roots = connected_components(
            self._links(first_pass.withColumn("open_chunks", lit(1)))
        )
        large_blocks = first_pass.where("chunks > 2").select(*self._blocks.columns)
        if large_blocks.isEmpty():
            return roots
        second_pass = self._chunked(
            _flag_outside_largest_component(large_blocks, roots)
        )
        return connected_components(
            roots.union(self._links(second_pass.where("open_chunks > 0")))
        )

    def all_links(self) -> DataFrame:
        candidates = self._suspects(
            self._chunked(self._blocks.withColumn("is_open", lit(True)))
        )
        group_func = partial(_find_all_edges, self._similarity)
        return _apply_per_group(
            candidates, group_func, "left long, right long, jaccard double"
        ).distinct()

    def _signed(self) -> DataFrame:
        bucket_counts = self._docs.select("text").mapInArrow(
            partial(shingles.count_common, self._similarity.words),
            "slot long, texts long",
        )
        log_frequency = log2(F.sum("texts")).cast("byte").alias("level")
        bucket_levels = bucket_counts.groupBy("slot").agg(log_frequency).toArrow()
        frequency_levels = np.zeros(shingles.NUM_FREQUENCY_BUCKETS, np.uint8)
        frequency_levels[bucket_levels["slot"].to_numpy()] = bucket_levels[
            "level"
        ].to_numpy()
        broadcast_levels = self._docs.sparkSession.sparkContext.broadcast(
            frequency_levels
        )
        compute_signatures = partial(shingles.signatures, self._similarity)
        signature = arrays.apply_text_udf(
            lambda texts: compute_signatures(broadcast_levels.value, texts),
            "text",
            shingles.SIGNATURE_SCHEMA,
        )
        return self._docs.select("doc", signature.alias("signature")).select(
            monotonically_increasing_id().alias("number"), "doc", "signature.*"
        )

    def _chunked(self, members: DataFrame) -> DataFrame:
        """Add each member's `chunk` index and its block's `chunks` and `open_chunks` counts.

        Members flagged `is_open` are assigned to the first `open_chunks` chunks.
        """
        weight = col("size").cast("long") + _SET_OVERHEAD

        def count_chunks(condition: Column) -> Column:
            return ceil(
                F.sum(when(condition, weight).otherwise(0)) / self._chunk_shingles
            )

        is_open = col("is_open")
        open_chunks = col("open_chunks")
        chunk_counts = members.groupBy("block").agg(
            count_chunks(is_open).alias("open_chunks"),
            (count_chunks(is_open) + count_chunks(~is_open)).alias("chunks"),
        )
        non_default_counts = broadcast_if_small(
            chunk_counts.where("open_chunks != 1 OR chunks != 1")
        )
        member_hash = when(col("set_id") == col("block"), 0).otherwise(
            xxhash64("block", "set_id")
        )
        closed_chunk = open_chunks + pmod(member_hash, col("chunks") - open_chunks)
        return (
            members.join(non_default_counts, "block", "left")
            .fillna(1, ["open_chunks", "chunks"])
            .withColumn(
                "chunk",
                when(is_open, pmod(member_hash, open_chunks)).otherwise(closed_chunk),
            )
        )

    def _suspects(self, chunked: DataFrame) -> DataFrame:
        """Compare open chunks with all chunks in their block to get `(cluster, set_id, text)` candidates."""
        chunk = col("chunk")
        other_chunk = col("other")
        is_open = chunk < col("open_chunks")
        num_paired_chunks = when(is_open, col("chunks")).otherwise(col("open_chunks"))
        tile_key = concat_ws(
            "/", "block", least(chunk, other_chunk), greatest(chunk, other_chunk)
        )
        tiles = (
            chunked.join(
                prevent_broadcast(self._sets.select("set_id", "bitmap")), "set_id"
            )
            .withColumn("other", explode(sequence(lit(0), num_paired_chunks - 1)))
            .where((chunk != other_chunk) | (col("chunks") == 1))
            .select(tile_key.alias("tile"), "set_id", "size", "bitmap")
        )
        group_func = partial(_find_candidate_clusters, self._similarity)
        clusters = materialize(
            _apply_per_group(tiles, group_func, "cluster binary, set_id long")
            .distinct()
            .join(prevent_broadcast(self._sets.select("set_id", "doc")), "set_id")
        )
        texts = prefilter_by_bitmap(
            self._docs, clusters, col("doc.fingerprint")
        ).distinct()
        return clusters.join(prevent_broadcast(texts), "doc").select(
            "cluster", "set_id", "text"
        )

    def _links(self, chunked: DataFrame) -> DataFrame:
        group_func = partial(_find_spanning_edges, self._similarity)
        return _apply_per_group(
            self._suspects(chunked), group_func, "left long, right long"
        )


def _apply_prefix_filter(sets: DataFrame) -> DataFrame:
    """Return the sets that share enough prefix tokens with others, with their `unshared` count."""
    token_counts = (
        sets.select("set_id", explode("prefix").alias("token"))
        .groupBy("token")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("sets"))
    )
    unshared_counts = token_counts.where("sets = 1").groupBy("set_id").count()
    with_counts = sets.select("set_id", "allowance").join(
        unshared_counts, "set_id", "left"
    )
    with_counts = with_counts.withColumn("unshared", zeroifnull("count"))
    return with_counts.where("unshared <= allowance").select("set_id", "unshared")


def _blocks(sets: DataFrame) -> DataFrame:
    """Return `(block, set_id, size)`, blocking sets by the representative of each leading token.

    A token's representative is the set with the fewest unshared shingles, such as the original of
    many edited copies. Near-duplicates share many tokens but few representatives, so each set
    belongs to only a few blocks.
    """
    leading_token = explode(F.slice("prefix", 1, col("slack") + 1)).alias("token")
    postings = sets.select("set_id", "size", "unshared", leading_token)
    representative = F.min(struct("unshared", "set_id"))["set_id"].alias("block")
    token_blocks = postings.groupBy("token").agg(
        representative, count("*").alias("sets")
    )
    shared_postings = postings.join(
        prevent_broadcast(token_blocks.where("sets > 1")), "token"
    )
    return shared_postings.select("block", "set_id", "size").distinct()


def _flag_outside_largest_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `is_open`, which is true for members outside their block's largest component."""
    with_roots = materialize(
        members.join(
            prevent_broadcast(roots.toDF("set_id", "root")), "set_id", "left"
        ).withColumn("root", coalesce("root", "set_id"))
    )
    component_sizes = with_roots.groupBy("block", "root").count()
    largest = component_sizes.groupBy("block").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    with_largest = with_roots.join(broadcast_if_small(largest), "block")
    return with_largest.select(
        *members.columns, (col("root") != col("largest")).alias("is_open")
    )


def _apply_per_group(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Group by the first column and apply `func` to the remaining columns of each group.

    Most groups have only two rows, so many groups are processed per Arrow batch.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: arrays.RecordBatches) -> arrays.RecordBatches:
        groups = arrays.iter_sorted_groups(batches)
        return arrays.to_record_batches(
            (row for _, columns in groups for row in func(*columns)), arrow_schema
        )

    key = df.columns[0]
    return (
        repartition_across_cores(df, key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _find_candidate_clusters(
    similarity: SimilarityConfig, set_ids: tuple, sizes: tuple, bitmaps: tuple
) -> Iterator[tuple]:
    """Cluster sets whose bitmaps allow a match. Identical clusters get the same id in every tile."""
    signatures = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    ids = np.array(set_ids)
    for component in find_connected_components(
        signatures, np.array(sizes), similarity.threshold
    ):
        members = np.sort(ids[component])
        cluster_id = xxhash.xxh3_128_digest(members)
        yield from ((cluster_id, member) for member in members.tolist())


def _prepare_exact_verification(
    similarity: SimilarityConfig, texts: tuple
) -> tuple[list, np.ndarray, Callable]:
    """Return the shingle sets' fine-grained bitmaps and sizes, and an intersection size function."""
    slices = arrays.slice_by_size(
        np.array([len(text) for text in texts]), arrays.SLICE_BYTES
    )
    shingle_sets = [
        shingle_set
        for text_slice in slices
        for shingle_set in shingles.build_shingle_sets(
            pa.array(texts[text_slice]), similarity.words
        )
    ]

    def count_overlap(left: int, right: int) -> int:
        return len(
            np.intersect1d(shingle_sets[left], shingle_sets[right], assume_unique=True)
        )

    bitmaps = [
        build_token_bitmap(shingle_set, _FINE_BITS_PER_SHINGLE)
        for shingle_set in shingle_sets
    ]
    return (
        bitmaps,
        np.array([len(shingle_set) for shingle_set in shingle_sets]),
        count_overlap,
    )


def _find_spanning_edges(
    similarity: SimilarityConfig, set_ids: tuple, texts: tuple
) -> Iterator[tuple]:
    """Pair each set in a candidate cluster with the smallest id in its verified component."""
    bitmaps, sizes, count_overlap = _prepare_exact_verification(similarity, texts)

    def verify_pair(left: int, right: int) -> bool:
        return meets_jaccard_threshold(
            count_overlap(left, right), sizes[left] + sizes[right], similarity.threshold
        )

    for component in find_connected_components(
        bitmaps, sizes, similarity.threshold, verify_pair
    ):
        min_id, *other_ids = sorted(set_ids[member] for member in component)
        yield from ((min_id, other_id) for other_id in other_ids)


def _find_all_edges(
    similarity: SimilarityConfig, set_ids: tuple, texts: tuple
) -> Iterator[tuple]:
    bitmaps, sizes, count_overlap = _prepare_exact_verification(similarity, texts)
    for left, right in generate_candidate_pairs(bitmaps, sizes, similarity.threshold):
        overlap = count_overlap(left, right)
        size_sum = int(sizes[left] + sizes[right])
        if meets_jaccard_threshold(overlap, size_sum, similarity.threshold):
            yield *sorted((set_ids[left], set_ids[right])), overlap / (
                size_sum - overlap
            )
