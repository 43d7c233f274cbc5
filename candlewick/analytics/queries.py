"""Entry points for running the market reports against a data lake or an export."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.analytics import candles, listings, market, readings, returns, trending
from candlewick.plans import gold
from candlewick.plans.computed import computed, reusable
from candlewick.plans.derived import DerivedTable
from candlewick.plans.silver import (
    GLOBAL_STATS,
    HOURLY_TIMESERIES,
    MARKET_SNAPSHOT,
    OHLC_HISTORY,
    TRENDING_COINS,
    SilverTable,
)
from candlewick.session import materialize
from candlewick.sources.dataset import Dataset
from candlewick.sources.lake import Lake

PRICE = "current_price_usd"
CAP = "market_cap_usd"
CHANGE = "price_change_pct_24h"


def _read_valid_bronze_rows(
    spark: SparkSession, data_dir: str, table: SilverTable
) -> DataFrame:
    return table.kept(Dataset(spark, data_dir).bronze(table.feed))


def _read_stored_table(
    spark: SparkSession, data_dir: str, target: DerivedTable
) -> DataFrame:
    table = target.table(Lake.scratch(spark))
    table.replace(
        target.derive(*[computed(spark, data_dir, source) for source in target.inputs])
    )
    return table.read()


def _load_close_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reusable(spark, data_dir, OHLC_HISTORY, "close_price")


def top_n_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 50 coins by market cap with their candle and hourly reading counts."""
    quotes = computed(spark, data_dir, MARKET_SNAPSHOT).select(
        *MARKET_SNAPSHOT.key, CAP
    )
    return market.compute_universe_coverage(
        materialize(market.get_top_coins_by_market_cap(quotes)),
        _read_valid_bronze_rows(spark, data_dir, OHLC_HISTORY),
        _read_valid_bronze_rows(spark, data_dir, HOURLY_TIMESERIES),
    )


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily entries into and exits from the top 50 coins by market cap."""
    return market.find_universe_changes(reusable(spark, data_dir, MARKET_SNAPSHOT, CAP))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily gainer and loser counts with the advance-decline line."""
    return market.compute_market_breadth(
        computed(spark, data_dir, MARKET_SNAPSHOT),
        computed(spark, data_dir, gold.GLOBAL_DAILY),
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily market cap concentration metrics for the tracked coins."""
    return market.compute_market_concentration(
        reusable(spark, data_dir, MARKET_SNAPSHOT, CAP)
    )


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a chain-linked price index of the top 50 coins by market cap."""
    return market.compute_chain_linked_index(
        reusable(spark, data_dir, MARKET_SNAPSHOT, PRICE, CAP)
    )


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily market cap weights, limited to 10% per coin."""
    return market.compute_capped_weights(
        reusable(spark, data_dir, MARKET_SNAPSHOT, CAP)
    )


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 1-, 7- and 30-day returns and rank coins by 7-day return."""
    return returns.compute_trailing_returns(computed(spark, data_dir, MARKET_SNAPSHOT))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's return correlation with each of the top 50 coins by market cap."""
    return returns.compute_top_coin_correlations(
        reusable(spark, data_dir, MARKET_SNAPSHOT, CAP, CHANGE)
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's beta relative to the overall market."""
    return returns.compute_market_betas(
        computed(spark, data_dir, MARKET_SNAPSHOT),
        computed(spark, data_dir, GLOBAL_STATS),
    )


def approx_twin_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of coins with nearly identical daily price changes."""
    return returns.find_comoving_pairs(
        reusable(spark, data_dir, MARKET_SNAPSHOT, CHANGE)
    )


def pegged_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pegged coins with statistics on their deviation from the peg."""
    return returns.detect_pegged_coins(computed(spark, data_dir, MARKET_SNAPSHOT))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods in which each coin was tracked."""
    return listings.compute_listing_periods(
        reusable(spark, data_dir, MARKET_SNAPSHOT, PRICE, "market_cap_rank")
    )


def coin_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each coin's name and symbol."""
    return _read_stored_table(spark, data_dir, listings.COIN_NAME_HISTORY)


def coin_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coin ids by shared name to identify duplicate listings and successive rebrands."""
    return listings.find_alias_groups(computed(spark, data_dir, MARKET_SNAPSHOT))


def trending_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's trending day count, best position and longest streak."""
    return trending.build_leaderboard(computed(spark, data_dir, gold.TRENDING_ENRICHED))


def trending_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forward returns after trending and non-trending days."""
    return trending.compute_forward_returns(
        computed(spark, data_dir, MARKET_SNAPSHOT),
        computed(spark, data_dir, TRENDING_COINS),
    )


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly OHLC candles."""
    return candles.rollup_candles(computed(spark, data_dir, OHLC_HISTORY))


def calendar_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annualised volatility of daily close-to-close returns over 30 calendar days."""
    return candles.compute_daily_volatility(computed(spark, data_dir, OHLC_HISTORY))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crossovers of each coin's 7-day and 30-day moving averages."""
    return candles.find_ma_crossovers(
        gold.with_moving_averages(_load_close_prices(spark, data_dir))
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bollinger Bands over a rolling 20-candle window."""
    return candles.compute_bollinger_bands(_load_close_prices(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's 95% value at risk and expected shortfall, based on per-candle returns."""
    return candles.compute_tail_risk(
        gold.with_candle_returns(_load_close_prices(spark, data_dir))
    )


def momentum_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponential moving averages and the relative strength index for each candle."""
    return candles.compute_momentum_indicators(_load_close_prices(spark, data_dir))


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each coin with a volume spike flag."""
    return readings.get_latest_readings(computed(spark, data_dir, HOURLY_TIMESERIES))


def hourly_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to an hourly grid, forward-filling for up to one day."""
    return readings.resample_hourly(reusable(spark, data_dir, HOURLY_TIMESERIES))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's maximum drawdown and recovery timestamp."""
    return readings.compute_max_drawdowns(
        reusable(spark, data_dir, HOURLY_TIMESERIES, "price_usd")
    )


def volume_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive volume spikes into episodes."""
    return readings.find_spike_episodes(
        reusable(spark, data_dir, HOURLY_TIMESERIES, "price_usd", "volume_usd")
    )


def spike_sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume spikes by coin, month and sentiment, with all subtotals."""
    return readings.build_spike_cube(
        reusable(spark, data_dir, HOURLY_TIMESERIES, "volume_usd"),
        computed(spark, data_dir, gold.GLOBAL_DAILY),
    )
