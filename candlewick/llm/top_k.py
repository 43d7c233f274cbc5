"""Exact top-k inner-product search over vectors bucketed by norm.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (2015). An inner product is the product of two norms and a cosine. Buckets are scanned in
descending norm order, so a query's current k-th best score sets a cosine threshold for the next.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from candlewick.llm import arrays
from candlewick.operators.ranking import top_n_per_group
from candlewick.session import get_shuffle_partitions, written_out

# Approximate number of candidate vector components that a task holds in memory at once.
STRIPE_COMPONENTS = 2**22
BUCKET_VECTORS = 1024
# A bucket ends when norms fall below this fraction of its largest, subject to the minimum size.
_BUCKET_LENGTH_RATIO = 0.9
_MIN_BUCKET_SIZE = 32
# Below this cosine, coordinate pruning eliminates too few vectors to be worth its cost.
_COORDINATE_PRUNING_MIN_COSINE = 0.85
_FOCUS_COORDINATES = 3
_QUERY_BATCH_SIZE = 256
# Relax bounds by this much so that rounding errors never prune a true result.
_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)
_MATCH_SCHEMA = "query_id long, variant long, vec_id long, score long"


def quantise_vector(vector: Column | str, scale: int = 1024) -> Column:
    """Map each component to `floor(scale * x)`. Return null if any is null, NaN or infinite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    stripe_components: int = STRIPE_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector` (see `quantise_vector`); other columns are
    ignored. Candidates are hash-partitioned into stripes of bounded size, and are shuffled and
    bucketed only once. Queries are streamed against each stripe in batches. Nothing is broadcast
    or collected.

    Self-matches by id are excluded, and ties are broken by the smaller `vec_id`. Rows with a null
    id, vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Duplicate candidates can appear more than once, duplicate queries are deduplicated, and
    distinct queries that share an id are ranked separately. Scores that overflow 64 bits are
    clipped. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Partition by a materialized row id so that even duplicate rows spread across all stripes.
    candidates = written_out(
        _filter_valid_vectors(candidates).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    num_stripes = _stripe_count(candidates, stripe_components)
    striped_candidates = candidates.withColumn(
        "stripe", pmod(F.hash("row"), lit(num_stripes))
    ).drop("row")
    replicated_queries = (
        written_out(_filter_valid_vectors(queries).distinct())
        .withColumn("variant", xxhash64("vector"))
        .withColumn("stripe", explode(sequence(lit(0), lit(num_stripes - 1))))
    )
    matches = (
        striped_candidates.unionByName(replicated_queries, allowMissingColumns=True)
        .repartitionById(
            min(num_stripes, get_shuffle_partitions(queries.sparkSession)), "stripe"
        )
        .sortWithinPartitions("stripe", col("variant").isNotNull())
        .mapInArrow(partial(_search_stripes, k), _MATCH_SCHEMA)
    )
    top_k = top_n_per_group(
        matches, ["query_id", "variant"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.dropna().filter(forall("vector", lambda x: x.isNotNull()))


def _stripe_count(df: DataFrame, stripe_components: int) -> int:
    padded_size = count("*") * (zeroifnull(F.max(size("vector"))) + 1)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.agg(padded_size).first()[0] / stripe_components))


class _Vectors:
    """Vectors with their ids and norms, stored as both int64 and float64."""

    def __init__(self, ids: np.ndarray, exact: np.ndarray):
        self.ids = ids
        self.exact = exact
        self.values = exact.astype(np.float64)
        self.lengths = np.linalg.norm(self.values, axis=1)

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dim: int) -> "_Vectors":
        """Build vectors from `rows`, truncated or zero-padded to `dim` components."""
        vectors = pc.list_slice(rows["vector"], 0, dim)
        sizes = pc.list_value_length(vectors).to_numpy()
        exact = np.zeros((len(rows), dim), np.int64)
        exact[np.arange(dim) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
        return cls(rows["vec_id"].to_numpy(), exact)

    def __getitem__(self, index: np.ndarray | slice) -> "_Vectors":
        return _Vectors(self.ids[index], self.exact[index])

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


class _TopKAccumulator:
    """Tracks each query's running top `k` scores and candidate ids, in descending score order."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), _INT64_INFO.min)
        self.ids = np.full((queries, k), _INT64_INFO.max)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge the `scores` of candidates `ids` into the top k of the queries at `rows`."""
        k = self.scores.shape[1]
        kth_score = self.scores[rows, -1:]
        kth_id = self.ids[rows, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        if is_better.sum() > 2 * k * len(rows):
            is_better &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        row_idx, col_idx = np.divmod(np.flatnonzero(is_better), len(ids))
        query_idx = np.append(np.repeat(np.arange(len(rows)), k), row_idx)
        all_scores = np.append(self.scores[rows], scores[row_idx, col_idx])
        all_ids = np.append(self.ids[rows], ids[col_idx])
        order = np.lexsort((all_ids, ~all_scores, query_idx))
        top_idx = order[
            arrays.lengths_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(k)
        ]
        self.scores[rows], self.ids[rows] = all_scores[top_idx], all_ids[top_idx]


def _search_stripes(k: int, batches: arrays.RecordBatches) -> arrays.RecordBatches:
    """Search each stripe. Its candidates (null `variant`) must come first, then all queries."""
    chunks = (
        chunk for batch in batches for chunk in _split_at_stripe_boundaries(batch)
    )
    for _, stripe in groupby(chunks, lambda chunk: chunk["stripe"][0].as_py()):
        buckets = []
        for is_candidate, blocks in groupby(
            stripe, lambda chunk: chunk["variant"].null_count > 0
        ):
            if is_candidate:
                buckets = list(_bucket_by_norm(pa.Table.from_batches(blocks)))
            elif buckets:
                yield from (_search_block(block, buckets, k) for block in blocks)


def _split_at_stripe_boundaries(batch: pa.RecordBatch) -> arrays.RecordBatches:
    """Split a batch where the stripe changes or its candidates end and its queries begin."""
    group_key = 2 * batch["stripe"].to_numpy() + np.asarray(batch["variant"].is_valid())
    boundaries = np.flatnonzero(np.diff(group_key, prepend=-1, append=-1))
    return (batch[start:end] for start, end in pairwise(boundaries.tolist()))


def _search_block(
    block: pa.RecordBatch, buckets: list[_Vectors], k: int
) -> pa.RecordBatch:
    queries = _Vectors.of(block, buckets[0].exact.shape[1])
    top_k = _TopKAccumulator(len(block), k)
    for bucket in buckets:
        upper_bounds = queries.lengths * bucket.lengths[0] * (1 + _TOLERANCE)
        active_rows = np.flatnonzero(top_k.scores[:, -1] <= upper_bounds)
        if not len(active_rows):
            break
        for start in range(0, len(active_rows), _QUERY_BATCH_SIZE):
            rows = active_rows[start : start + _QUERY_BATCH_SIZE]
            for query_idx, candidates in _prune_candidates(
                queries[rows], bucket, top_k.scores[rows, -1]
            ):
                top_k.offer(
                    rows[query_idx],
                    _products(queries[rows[query_idx]], candidates),
                    candidates.ids,
                )
    row_idx, rank_idx = np.nonzero(top_k.scores > _INT64_INFO.min)
    return pa.record_batch(
        {
            "query_id": queries.ids[row_idx],
            "variant": block["variant"].to_numpy()[row_idx],
            "vec_id": top_k.ids[row_idx, rank_idx],
            "score": top_k.scores[row_idx, rank_idx],
        }
    )


def _bucket_by_norm(stripe: pa.Table) -> Iterator[_Vectors]:
    """Yield buckets of vectors with similar norms, in descending norm order."""
    vectors = _Vectors.of(
        stripe, pc.max(pc.list_value_length(stripe["vector"])).as_py() or 1
    )
    order = np.lexsort((vectors.ids, -vectors.lengths))
    norms, start = vectors.lengths[order], 0
    while start < len(order):
        within_ratio = (
            norms[start : start + BUCKET_VECTORS] >= _BUCKET_LENGTH_RATIO * norms[start]
        )
        end = start + max(int(within_ratio.sum()), _MIN_BUCKET_SIZE)
        yield vectors[order[start:end]]
        start = end


def _prune_candidates(
    queries: _Vectors, bucket: _Vectors, min_scores: np.ndarray
) -> Iterator[tuple[np.ndarray, _Vectors]]:
    """Yield groups of query indices with the vectors that may reach any of their `min_scores`.

    A query's cosine threshold for this bucket determines whether it is pruned by coordinates as
    well as by norm.
    """
    min_cosines = min_scores / np.maximum(queries.lengths * bucket.lengths[0], 1)
    mask = (
        np.outer(queries.lengths, bucket.lengths) * (1 + _TOLERANCE)
        >= min_scores[:, None]
    )
    use_coords = min_cosines >= _COORDINATE_PRUNING_MIN_COSINE
    if use_coords.any():
        mask[use_coords] &= _angle_bound_mask(
            queries[use_coords], bucket, min_cosines[use_coords]
        )
    for group in (use_coords, ~use_coords):
        query_idx = np.flatnonzero(group & mask.any(axis=1))
        if len(query_idx):
            yield query_idx, bucket[mask[query_idx].any(axis=0)]


def _angle_bound_mask(
    queries: _Vectors, bucket: _Vectors, min_cosines: np.ndarray
) -> np.ndarray:
    """Flag vectors that may meet each query's cosine threshold, using its largest coordinates.

    By the triangle inequality, the angles that two unit vectors make with an axis differ by at
    most the angle between them.
    """
    unit_queries = queries.directions()
    unit_candidates = bucket.directions().T
    max_angle = np.arccos(np.clip(min_cosines - _TOLERANCE, -1, 1))
    mask = np.ones((len(unit_queries), unit_candidates.shape[1]), bool)
    for axis in np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES].T:
        axis_angle = np.arccos(
            np.clip(unit_queries[np.arange(len(unit_queries)), axis], -1, 1)
        )
        low = np.cos(np.minimum(axis_angle + max_angle, np.pi)) - _TOLERANCE
        high = np.cos(np.maximum(axis_angle - max_angle, 0)) + _TOLERANCE
        mask &= (unit_candidates[axis] >= low[:, None]) & (
            unit_candidates[axis] <= high[:, None]
        )
    return mask


def _products(queries: _Vectors, vectors: _Vectors) -> np.ndarray:
    """Compute exact inner products, masking self-matches with the minimum int64 value.

    No partial sum exceeds the product of the norms, so float64 is exact while that is below 2**53.
    """
    if queries.lengths.max() * vectors.lengths.max() < 2**52:
        scores = (queries.values @ vectors.values.T).astype(np.int64)
    else:
        bigint_scores = queries.exact.astype(object) @ vectors.exact.astype(object).T
        scores = np.clip(bigint_scores, _INT64_INFO.min + 1, _INT64_INFO.max).astype(
            np.int64
        )
    scores[queries.ids[:, None] == vectors.ids] = _INT64_INFO.min
    return scores
