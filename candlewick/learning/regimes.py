"""Detect calm and turbulent volatility regimes for each coin from its own candles.

Each candle is assigned the volatility over a centred rolling window. A coin's values are then split
into the two clusters with minimum within-cluster variance, by exhaustive search over a bounded-size
histogram. The labels use later candles too, so they are retrospective and are not forecasts.
"""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    floor,
    greatest,
    lag,
    lit,
    log,
    log2,
    sqrt,
    try_divide,
    unix_seconds,
    when,
)

from candlewick.functions.conversions import SECONDS_PER_DAY
from candlewick.functions.measures import percent_change
from candlewick.operators.lookups import broadcast_if_small
from candlewick.operators.merge import deduplicate_by_key
from candlewick.operators.series import apply_series_window
from candlewick.session import materialize

TIME_COLUMN = "ohlc_timestamp"
NUM_NEIGHBOURS = 10
BINS_PER_OCTAVE = 16
MIN_VOLATILITY = 1e-9
# Sampling noise alone splits a single-regime coin into levels that differ by a factor of about 1.3.
MIN_REGIME_RATIO = 1.5


def compute_local_volatility(candles: DataFrame) -> DataFrame:
    """Compute each candle's return and centred rolling volatility in percent per day.

    Log returns are scaled by the square root of elapsed time to adjust for candle intervals and gaps.
    The standard deviation is estimated from their mean absolute value, which is more robust to outliers.
    """

    def add_volatility(chunk: DataFrame, window: WindowSpec) -> DataFrame:
        close = col("close_price")
        previous_close = lag("close_price").over(window)
        elapsed_days = (
            unix_seconds(TIME_COLUMN) - unix_seconds(lag(TIME_COLUMN).over(window))
        ) / SECONDS_PER_DAY
        returns_df = chunk.withColumns(
            {
                "return_pct": percent_change(close, previous_close),
                "move": F.abs(log(close) - log(previous_close))
                * 100
                / sqrt(elapsed_days),
            }
        )
        mean_abs_return = avg("move").over(
            window.rowsBetween(-NUM_NEIGHBOURS, NUM_NEIGHBOURS)
        )
        return returns_df.withColumn(
            "local_volatility", mean_abs_return * math.sqrt(math.pi / 2)
        )

    volatility_df = apply_series_window(
        candles,
        "coin_id",
        TIME_COLUMN,
        add_volatility,
        NUM_NEIGHBOURS + 1,
        NUM_NEIGHBOURS,
    )
    return volatility_df.select(
        "coin_id", TIME_COLUMN, "return_pct", "local_volatility"
    )


def estimate_regime_levels(volatility_df: DataFrame) -> DataFrame:
    """Estimate `calm_level`, `turbulent_level` and `threshold` for coins that have two regimes."""
    volatility = col("local_volatility")
    candle_count = col("candles")
    bin_index = floor(log2(greatest(volatility, lit(MIN_VOLATILITY))) * BINS_PER_OCTAVE)
    coin_window = Window.partitionBy("coin_id")
    cumulative_window = coin_window.orderBy("slot").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Without smoothing, a few zero-volatility days would be log-scale outliers and form their own cluster.
    smoothing = (
        F.sum("total").over(coin_window) / F.sum(candle_count).over(coin_window) / 4
        + MIN_VOLATILITY
    )
    histogram = (
        volatility_df.filter(volatility.isNotNull())
        .groupBy("coin_id", bin_index.alias("slot"))
        .agg(
            count("*").alias("candles"),
            F.sum(volatility).alias("total"),
            F.max(volatility).alias("top"),
        )
        .withColumn("logs", log(col("total") / candle_count + smoothing) * candle_count)
    )
    lower_sums = {
        name: F.sum(name).over(cumulative_window)
        for name in ("candles", "total", "logs")
    }
    upper_sums = {
        name: F.sum(name).over(coin_window) - lower_sum
        for name, lower_sum in lower_sums.items()
    }
    mean_diff = (
        try_divide(upper_sums["logs"], upper_sums["candles"])
        - lower_sums["logs"] / lower_sums["candles"]
    )
    splits = histogram.select(
        "coin_id",
        (mean_diff**2 * lower_sums["candles"] * upper_sums["candles"]).alias(
            "variance_explained"
        ),
        col("top").alias("threshold"),
        (lower_sums["total"] / lower_sums["candles"]).alias("calm_level"),
        try_divide(upper_sums["total"], upper_sums["candles"]).alias("turbulent_level"),
    )
    best_splits = deduplicate_by_key(
        splits, ["coin_id"], [desc("variance_explained"), "threshold"]
    )
    return best_splits.drop("variance_explained").filter(
        col("turbulent_level") >= col("calm_level") * MIN_REGIME_RATIO
    )


def label_regimes(candles: DataFrame) -> DataFrame:
    """Label every candle "calm" or "turbulent". A coin with a single regime is calm throughout."""
    volatility_df = materialize(compute_local_volatility(candles))
    regime = when(col("local_volatility") > col("threshold"), "turbulent").otherwise(
        "calm"
    )
    regime_levels = broadcast_if_small(estimate_regime_levels(volatility_df))
    return volatility_df.join(regime_levels, "coin_id", "left").select(
        *volatility_df.columns, regime.alias("regime"), "calm_level", "turbulent_level"
    )
