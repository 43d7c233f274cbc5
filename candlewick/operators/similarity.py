"""Find vector pairs with high cosine similarity using locality-sensitive hashing (LSH).

Candidates are vectors that share a bucket in at least one random-hyperplane hash table
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Every candidate
is then verified exactly, so false negatives are possible but false positives are not.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from candlewick.operators.lookups import broadcast_if_small, prevent_broadcast
from candlewick.session import materialize, repartition_across_cores

# False negative rate for a pair exactly at the threshold. It is lower for more similar pairs.
MISS_PROBABILITY = 0.002
MAX_HYPERPLANES = 48
# Approximate cost of verifying a candidate, relative to hashing a vector into one bucket.
CANDIDATE_CHECK_COST = 20
TILE_ROWS = 1_000
EARLY_HASH_TABLES = 8
SEED = 7


def dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of doubles."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def find_cosine_pairs(
    vectors_df: DataFrame, dimensions: int, threshold: float
) -> DataFrame:
    """Return `(id_a, id_b, similarity)` for pairs at or above `threshold`, with `id_a < id_b`.

    Input rows are `(id, vector)` and must not include zero vectors. Identical vectors are
    deduplicated for the search and represented by their smallest id (`leader`).
    """
    vectors_df = materialize(vectors_df)
    norm = sqrt(dot_product(col("vector"), col("vector")))
    distinct_df = materialize(
        vectors_df.groupBy("vector")
        .agg(F.min("id").alias("leader"), count("*").alias("copies"))
        .withColumn("length", norm)
    )
    num_hyperplanes, num_tables = _choose_lsh_parameters(distinct_df, threshold)
    hashed_df = distinct_df.select(
        col("leader").alias("id"),
        _make_lsh_bucket_udf(dimensions, num_hyperplanes, num_tables)("vector").alias(
            "buckets"
        ),
    )

    def build_join_side(side: str) -> DataFrame:
        return distinct_df.select(
            col("leader").alias(f"id_{side}"), struct("*").alias(side)
        )

    cosine = dot_product(col("a.vector"), col("b.vector")) / (
        col("a.length") * col("b.length")
    )
    similar_pairs_df = (
        _find_lsh_candidates(materialize(hashed_df))
        .join(build_join_side("a"), "id_a")
        .join(build_join_side("b"), "id_b")
        .select("a", "b", least(cosine, lit(1.0)).alias("similarity"))
        .where(col("similarity") >= threshold)
    )
    duplicate_pairs_df = distinct_df.where(col("copies") > 1).select(
        struct("*").alias("a"), struct("*").alias("b"), lit(1.0).alias("similarity")
    )
    members_df = vectors_df.join(distinct_df, "vector").select("id", "leader", "copies")
    return _expand_duplicate_pairs(
        similar_pairs_df.unionByName(duplicate_pairs_df), members_df
    )


def _choose_lsh_parameters(distinct_df: DataFrame, threshold: float) -> tuple[int, int]:
    """Return the hyperplanes per table and the number of tables that minimize the estimated cost.

    More vectors, or a higher average similarity, require finer buckets.
    """
    components_df = distinct_df.select(
        posexplode("vector").alias("axis", "value"), "length"
    )
    axis_stats_df = components_df.groupBy("axis").agg(
        count("*").alias("vectors"), avg(col("value") / col("length")).alias("mean")
    )
    num_vectors, mean_cosine = axis_stats_df.agg(
        F.max("vectors"), F.sum(col("mean") ** 2)
    ).first()

    def estimate_collision_probability(cosine: float, num_hyperplanes: int) -> float:
        return (1 - math.acos(min(cosine, 0.9999)) / math.pi) ** num_hyperplanes

    def compute_num_tables(num_hyperplanes: int) -> int:
        return math.ceil(
            math.log(MISS_PROBABILITY)
            / math.log1p(-estimate_collision_probability(threshold, num_hyperplanes))
        )

    def estimate_cost(num_hyperplanes: int) -> float:
        expected_collisions = (num_vectors or 0) * estimate_collision_probability(
            mean_cosine or 0.0, num_hyperplanes
        )
        return compute_num_tables(num_hyperplanes) * (
            1 + CANDIDATE_CHECK_COST * expected_collisions
        )

    best_num_hyperplanes = min(range(1, MAX_HYPERPLANES + 1), key=estimate_cost)
    return best_num_hyperplanes, compute_num_tables(best_num_hyperplanes)


def _make_lsh_bucket_udf(dimensions: int, num_hyperplanes: int, num_tables: int):
    """Build a UDF giving a vector's bucket per table: the table index, then one bit per hyperplane."""

    @pandas_udf("array<bigint>")
    def compute_buckets(vectors: pd.Series) -> pd.Series:
        rng = np.random.default_rng(SEED)
        matrix = np.stack(vectors.to_numpy())
        bit_values = 1 << np.arange(num_hyperplanes)
        bucket_ids = np.empty((len(matrix), num_tables), dtype=np.int64)
        for table_index in range(num_tables):
            sign_bits = matrix @ rng.standard_normal((dimensions, num_hyperplanes)) > 0
            bucket_ids[:, table_index] = (
                table_index << num_hyperplanes
            ) + sign_bits @ bit_values
        return pd.Series(list(bucket_ids))

    return compute_buckets


def _tile_index(id_col: str, size: Column) -> Column:
    """Hash an id to one of the tiles of a group with `size` rows."""
    return pmod(xxhash64(id_col), ceil(size / TILE_ROWS))


def _explode_tile_indices(size: Column) -> Column:
    return explode(sequence(lit(0), ceil(size / TILE_ROWS) - 1))


def _find_lsh_candidates(hashed_df: DataFrame) -> DataFrame:
    """Return candidate pairs, splitting skewed buckets into tiles that are joined in parallel.

    Near-duplicate vectors collide in almost every table. To avoid shuffling them once per table,
    a pair is skipped if it has already collided in one of the first `EARLY_HASH_TABLES` tables.
    """
    bucket_size = col("count")
    entries_df = hashed_df.select(
        "id",
        F.slice("buckets", 1, EARLY_HASH_TABLES).alias("early"),
        explode("buckets").alias("bucket"),
    )
    bucket_sizes_df = broadcast_if_small(
        entries_df.groupBy("bucket").count().where(bucket_size > 1)
    )
    colliding_df = entries_df.join(bucket_sizes_df, "bucket")
    join_keys = ["bucket", "tile_a", "tile_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return colliding_df.select(
            "bucket",
            col("id").alias(f"id_{side}"),
            col("early").alias(f"early_{side}"),
            _tile_index("id", bucket_size).alias(f"tile_{side}"),
            _explode_tile_indices(bucket_size).alias(f"tile_{other_side}"),
        )

    pairs_df = repartition_across_cores(build_join_side("a", "b"), *join_keys).join(
        prevent_broadcast(build_join_side("b", "a")), join_keys
    )
    for table_index in range(EARLY_HASH_TABLES):
        bucket_a = get("early_a", table_index)
        bucket_b = get("early_b", table_index)
        pairs_df = pairs_df.where(
            bucket_a.isNull() | (bucket_a != bucket_b) | (bucket_a >= col("bucket"))
        )
    return pairs_df.where(col("id_a") < col("id_b")).select("id_a", "id_b").distinct()


def _expand_duplicate_pairs(
    leader_pairs_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Expand pairs of representative ids into pairs of their member ids, tiling to limit skew."""
    pairs_df = leader_pairs_df
    for side in "ab":
        pairs_df = pairs_df.withColumn(
            f"tile_{side}", _explode_tile_indices(col(f"{side}.copies"))
        )
        pairs_df = pairs_df.withColumn(side, col(f"{side}.leader"))
    pairs_df = repartition_across_cores(pairs_df, "a", "tile_a", "b", "tile_b")
    for side in "ab":
        tiled_members_df = members_df.select(
            col("leader").alias(side),
            _tile_index("id", col("copies")).alias(f"tile_{side}"),
            col("id").alias(f"id_{side}"),
        )
        pairs_df = pairs_df.join(tiled_members_df, [side, f"tile_{side}"])
    return pairs_df.where((col("a") != col("b")) | (col("id_a") < col("id_b"))).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "similarity",
    )
