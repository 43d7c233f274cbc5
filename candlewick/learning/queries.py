"""Query entry points that train and apply the models on a data lake or an export."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.learning.bad_ticks import score_ticks
from candlewick.learning.factors import compute_factor_exposures
from candlewick.learning.forecasts import forecast_volatility, predict_trending
from candlewick.learning.regimes import label_regimes
from candlewick.learning.segments import segment_coins
from candlewick.operators.slices import global_max
from candlewick.plans.computed import computed, reusable
from candlewick.plans.gold import with_candle_returns
from candlewick.plans.silver import (
    HOURLY_TIMESERIES,
    MARKET_SNAPSHOT,
    OHLC_HISTORY,
    TRENDING_COINS,
)


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into five segments by market cap, volatility and turnover."""
    return segment_coins(computed(spark, data_dir, MARKET_SNAPSHOT))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's exposure to the top three common factors of the last month."""
    return compute_factor_exposures(
        reusable(spark, data_dir, MARKET_SNAPSHOT, "price_change_pct_24h")
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day volatility forecasts and actual values for the last week."""
    close_prices = reusable(spark, data_dir, OHLC_HISTORY, "ohlc_date", "close_price")
    return forecast_volatility(
        with_candle_returns(close_prices), global_max(close_prices, "ohlc_date")
    )


def trending_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked coin's trending probability and actual outcome for the last five days."""
    return predict_trending(
        computed(spark, data_dir, MARKET_SNAPSHOT),
        reusable(spark, data_dir, TRENDING_COINS),
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every candle as calm or turbulent using a per-coin volatility threshold."""
    return label_regimes(reusable(spark, data_dir, OHLC_HISTORY, "close_price"))


def bad_tick_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every hourly reading by how likely it is to be a provider error."""
    return score_ticks(
        reusable(spark, data_dir, HOURLY_TIMESERIES),
        computed(spark, data_dir, OHLC_HISTORY),
    )
