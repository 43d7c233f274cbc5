"""Cluster coins into segments by market cap, volatility and turnover."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    log1p,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from candlewick.session import run_in_parallel, materialize

FEATURE_COLUMNS = ("log_cap", "log_volatility", "turnover")
NUM_SEGMENTS = 5
MIN_PRICE_CHANGES = 5
# k-means only finds a local optimum, so run it with several seeds.
NUM_KMEANS_RUNS = 6
COINS_PER_TASK = 100_000


def build_coin_features(snapshot: DataFrame) -> DataFrame:
    """Compute size, volatility and turnover for coins with enough non-null price changes."""
    price_change = col("price_change_pct_24h")
    market_cap = col("market_cap_usd")
    return (
        snapshot.groupBy("coin_id")
        .agg(
            avg(log(market_cap)).alias("log_cap"),
            log1p(stddev_samp(price_change)).alias("log_volatility"),
            avg(col("total_volume_24h_usd") / market_cap).alias("turnover"),
            count(price_change).alias("changes"),
        )
        .filter(col("changes") >= MIN_PRICE_CHANGES)
        .drop("changes")
    )


def segment_coins(snapshot: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster the standardised features with k-means. Segment 0 has the largest coins."""
    features_df = materialize(build_coin_features(snapshot))
    stat_columns = [
        struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in FEATURE_COLUMNS
    ]
    num_coins, *feature_stats = features_df.agg(count("*"), *stat_columns).first()
    if not num_coins:
        return features_df.withColumn("segment", lit(0))

    scaled_features = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    # Seeded initialisation samples rows by position, so partitioning and order must depend only on the coins.
    vectors_df = materialize(
        features_df.withColumn("features", array_to_vector(array(*scaled_features)))
        .repartition(math.ceil(num_coins / COINS_PER_TASK), "coin_id")
        .sortWithinPartitions("coin_id")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(vectors_df)

    models = run_in_parallel(snapshot.sparkSession, fit_kmeans, range(NUM_KMEANS_RUNS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    size_ranks = [
        sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    segment = lit(size_ranks)[col("prediction")].alias("segment")
    return best_model.transform(vectors_df).select(*features_df.columns, segment)
