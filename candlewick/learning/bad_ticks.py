"""Anomaly scores for readings that pass the data quality rules but are likely provider errors.

A real price move persists and is reflected in the market cap. A bad tick deviates from the readings
on both sides, breaks the cap-to-price ratio, or falls outside its covering candle. Each deviation
is normalised by the coin's typical change between readings.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    get,
    greatest,
    lag,
    lit,
    log,
    log1p,
    shiftright,
    sort_array,
    sqrt,
    struct,
    unix_seconds,
    when,
)

from candlewick.audits.series import with_covering_candle
from candlewick.functions.conversions import SECONDS_PER_HOUR
from candlewick.operators.lookups import broadcast_if_small
from candlewick.operators.series import apply_series_window
from candlewick.session import materialize

TIME_COLUMN = "hour_timestamp"
READING_COLUMNS = ("coin_id", TIME_COLUMN, "price_usd", "market_cap_usd", "volume_usd")
NUM_NEIGHBOURS = 2
MAX_NEIGHBOUR_GAP_SECONDS = 6 * SECONDS_PER_HOUR
# Lower bound on each scale, as a relative change, however low a coin's volatility is.
MIN_SCALES = {"price": 0.005, "supply": 0.005, "volume": 0.5}
# Reached by one normalised deviation of 20, or by two simultaneous deviations of 4.4.
ANOMALY_SCORE_THRESHOLD = 6.0


def _distance_outside_bounds(value: Column, low: Column, high: Column) -> Column:
    """Return how far `value` lies outside [`low`, `high`], or 0 where nulls prevent the comparison."""
    return greatest(low - value, value - high, lit(0.0))


def compute_deviations(readings: DataFrame) -> DataFrame:
    """Compute deviations of log price, implied supply and volume: `_step` is the absolute change
    from the previous reading, and `_off` is the distance from the centred rolling median.
    """
    log_metrics = {
        "price": log("price_usd"),
        "supply": log("market_cap_usd") - log("price_usd"),
        "volume": log1p("volume_usd"),
    }

    offsets = [
        offset for offset in range(-NUM_NEIGHBOURS, NUM_NEIGHBOURS + 1) if offset
    ]
    point = struct(
        unix_seconds(TIME_COLUMN).alias("second"),
        *[metric.alias(name) for name, metric in log_metrics.items()],
    )

    def add_neighbours(chunk: DataFrame, window: WindowSpec) -> DataFrame:
        lag_columns = {
            f"point{offset}": lag("point", offset).over(window) for offset in offsets
        }
        return chunk.withColumn("point", point).withColumns(lag_columns)

    def get_neighbour_value(offset: int, name: str) -> Column:
        neighbour = col(f"point{offset}")
        is_within_gap = (
            F.abs(neighbour["second"] - col("point.second"))
            <= MAX_NEIGHBOUR_GAP_SECONDS
        )
        return when(is_within_gap, neighbour[name])

    helper_columns, deviation_columns = {}, []
    for name in log_metrics:
        current, neighbours = col("point")[name], {
            offset: get_neighbour_value(offset, name) for offset in offsets
        }
        helper_columns[f"{name}_sorted"] = sort_array(
            array(current, *neighbours.values()), asc=False
        )
        helper_columns[f"{name}_known"] = sum(
            value.isNotNull().cast("int") for value in neighbours.values()
        )
        median_bounds = [
            get(f"{name}_sorted", shiftright(col(f"{name}_known") + round_up, 1))
            for round_up in (1, 0)
        ]
        deviation_columns += [
            F.abs(current - neighbours[1]).alias(f"{name}_step"),
            _distance_outside_bounds(current, *median_bounds).alias(f"{name}_off"),
        ]

    windowed_df = apply_series_window(
        readings.select(*READING_COLUMNS),
        "coin_id",
        TIME_COLUMN,
        add_neighbours,
        NUM_NEIGHBOURS,
        NUM_NEIGHBOURS,
    )
    return windowed_df.withColumns(helper_columns).select(
        *READING_COLUMNS, *deviation_columns
    )


def estimate_robust_scales(deviations: DataFrame) -> DataFrame:
    """Estimate the approximate 95th percentile of the step size for each coin and metric.

    The estimate uses the mean square root of the steps, which is robust to the bad ticks themselves.
    """
    return deviations.groupBy("coin_id").agg(
        *[
            greatest(3 * avg(sqrt(f"{name}_step")) ** 2, lit(min_scale)).alias(
                f"{name}_scale"
            )
            for name, min_scale in MIN_SCALES.items()
        ]
    )


def score_ticks(readings: DataFrame, candles: DataFrame) -> DataFrame:
    """Return every reading with its anomaly `score`, an `is_suspect` flag and, if set, the main `reason`.

    The score sums the deviations' negative log-likelihoods under a heavy-tailed (Cauchy)
    distribution, so several moderate deviations outweigh a single extreme one.
    """
    deviations = materialize(compute_deviations(readings))
    candle_distance = _distance_outside_bounds(
        log("price_usd"), log("low_price"), log("high_price")
    )
    scaled_deviations = {
        "price_jump": col("price_off") / col("price_scale"),
        "cap_mismatch": col("supply_off") / col("supply_scale"),
        "volume_jump": col("volume_off") / col("volume_scale"),
        "outside_candle": candle_distance / col("price_scale"),
    }
    is_suspect = col("score") >= ANOMALY_SCORE_THRESHOLD
    top_reason = coalesce(
        *[
            when(col(name) == greatest(*scaled_deviations), name)
            for name in scaled_deviations
        ]
    )
    return (
        with_covering_candle(deviations, candles)
        .join(broadcast_if_small(estimate_robust_scales(deviations)), "coin_id")
        .withColumns(scaled_deviations)
        .withColumn("score", sum(log1p(col(name) ** 2) for name in scaled_deviations))
        .select(
            *READING_COLUMNS,
            *scaled_deviations,
            "score",
            is_suspect.alias("is_suspect"),
            when(is_suspect, top_reason).alias("reason"),
        )
    )
