"""Individual transformations from silver tables to gold and dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from candlewick.functions import measures
from candlewick.operators.lookups import attach_latest_row
from candlewick.operators.ranking import (
    daily_totals,
    flag_daily_top,
    with_rank,
    with_share,
)
from candlewick.operators.series import with_trailing_means
from candlewick.operators.slices import filter_latest, filter_trailing_days
from candlewick.plans import gold, kpi
from candlewick.plans.computed import computed, reusable
from candlewick.plans.flatten import CANDLE_PRICES
from candlewick.plans.silver import HOURLY_TIMESERIES, MARKET_SNAPSHOT, OHLC_HISTORY
from candlewick.session import materialize

DATE = "snapshot_date"
CAP = "market_cap_usd"
CHANGE = "price_change_pct_24h"


def _select_quote_measures(
    spark: SparkSession, data_dir: str, *shown: str
) -> DataFrame:
    quotes = computed(spark, data_dir, MARKET_SNAPSHOT).withColumns(
        gold.quote_measures()
    )
    return quotes.select(*MARKET_SNAPSHOT.key, *shown)


def daily_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's 24-hour price range (high minus low)."""
    return _select_quote_measures(
        spark, data_dir, "high_24h_usd", "low_24h_usd", "price_range_24h_usd"
    )


def distances_from_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price relative to the coin's all-time high, as a percentage."""
    return _select_quote_measures(
        spark, data_dir, "current_price_usd", "ath_usd", "price_to_ath_pct"
    )


def supply_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's circulating supply as a percentage of its total supply."""
    supply_columns = ("circulating_supply", "total_supply")
    return _select_quote_measures(
        spark, data_dir, *supply_columns, "supply_utilisation_pct"
    )


def _flag_movers(spark: SparkSession, data_dir: str, *flags: str) -> DataFrame:
    sort_orders = {flag: gold.mover_sort_orders()[flag] for flag in flags}
    price_changes = reusable(spark, data_dir, MARKET_SNAPSHOT, CHANGE)
    return flag_daily_top(price_changes, DATE, "coin_id", sort_orders, gold.TOP_MOVERS)


def gainer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the five highest price changes of each day."""
    return _flag_movers(spark, data_dir, "is_top5_gainer")


def loser_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the five lowest price changes of each day, sorting nulls first."""
    return _flag_movers(spark, data_dir, "is_top5_loser")


def mover_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each quote's badge from its top-five gainer and loser flags."""
    flags = list(gold.mover_sort_orders())
    badge = measures.mover_badge(*map(col, flags))
    return _flag_movers(spark, data_dir, *flags).withColumn("gainer_loser_badge", badge)


def move_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each quote as a gainer, a loser or flat."""
    category = measures.move_category(col(CHANGE)).alias("category")
    return computed(spark, data_dir, MARKET_SNAPSHOT).select(
        *MARKET_SNAPSHOT.key, CHANGE, category
    )


def change_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank price changes within each day, over the full history."""
    price_changes = reusable(spark, data_dir, MARKET_SNAPSHOT, CHANGE)
    return with_rank(price_changes, [DATE], CHANGE, "gainer_rank_daily")


def market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's share of the total tracked market cap per day."""
    market_caps = reusable(spark, data_dir, MARKET_SNAPSHOT, CAP)
    return with_share(
        market_caps,
        daily_totals(market_caps, DATE, CAP),
        DATE,
        CAP,
        "mkt_cap_share_pct",
    )


def latest_day_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes for the latest snapshot date, excluding coins last seen earlier."""
    return filter_latest(reusable(spark, data_dir, MARKET_SNAPSHOT), DATE)


def recent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes within the movers dashboard's lookback window."""
    return filter_trailing_days(
        reusable(spark, data_dir, MARKET_SNAPSHOT), DATE, kpi.MOVER_DAYS
    )


def movers_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movers dashboard's date range, ending at the latest snapshot rather than today."""
    return computed(spark, data_dir, MARKET_SNAPSHOT).agg(
        date_sub(F.max(DATE), kpi.MOVER_DAYS).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )


def listed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin name lookup table used by the dashboards."""
    return kpi.current_names(reusable(spark, data_dir, MARKET_SNAPSHOT, "name"))


def named_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the coin's display name to each candle."""
    candles = computed(spark, data_dir, OHLC_HISTORY).select(*OHLC_HISTORY.key)
    return kpi.with_coin_name(
        candles, reusable(spark, data_dir, MARKET_SNAPSHOT, "name")
    )


def tracked_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trending coins that have a valid quote on the same day."""
    trending = computed(spark, data_dir, gold.TRENDING_ENRICHED)
    return trending.select(
        *gold.TRENDING_ENRICHED.key, "market_cap_rank", "is_also_top50"
    )


def readings_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each chart reading to the global market stats for the same date."""
    return kpi.with_daily_context(
        computed(spark, data_dir, HOURLY_TIMESERIES),
        computed(spark, data_dir, gold.GLOBAL_DAILY),
    )


def quotes_beside_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote's market cap to the latest global market stats."""
    market_caps = computed(spark, data_dir, MARKET_SNAPSHOT).select(
        *MARKET_SNAPSHOT.key, CAP
    )
    global_stats = computed(spark, data_dir, gold.GLOBAL_DAILY)
    return attach_latest_row(
        market_caps, global_stats, "stats_date", kpi.MARKET_CONTEXT_COLUMNS
    )


def dominance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily market dominance of BTC, ETH and altcoins."""
    dominance_columns = (
        "btc_dominance_pct",
        "eth_dominance_pct",
        "altcoin_dominance_pct",
        "btc_eth_combined_pct",
    )
    return computed(spark, data_dir, gold.GLOBAL_DAILY).select(
        "stats_date", *dominance_columns
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's global market cap change and the sentiment derived from it."""
    global_stats = computed(spark, data_dir, gold.GLOBAL_DAILY)
    return global_stats.select(
        "stats_date", "market_cap_change_pct_24h", "market_sentiment"
    )


def _load_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return computed(spark, data_dir, OHLC_HISTORY).select(
        *OHLC_HISTORY.key, *CANDLE_PRICES
    )


def candle_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's body, range and direction."""
    metrics = measures.candle_metrics(*map(col, CANDLE_PRICES))
    return _load_candles(spark, data_dir).withColumns(metrics)


def candle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's open-to-close percentage change."""
    pct_change = measures.percent_change(col("close_price"), col("open_price"))
    return _load_candles(spark, data_dir).withColumn("pct_change_in_period", pct_change)


def close_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's close-to-close return."""
    return gold.with_candle_returns(
        reusable(spark, data_dir, OHLC_HISTORY, "close_price")
    )


def _compute_moving_average(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    close_prices = reusable(spark, data_dir, OHLC_HISTORY, "close_price")
    window_days = {name: gold.MOVING_AVERAGE_DAYS[name]}
    return with_trailing_means(
        close_prices, *OHLC_HISTORY.key, "close_price", window_days
    )


def weekly_average_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 7-day moving average of the close price."""
    return _compute_moving_average(spark, data_dir, "rolling_7day_avg_close")


def monthly_average_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 30-day moving average of the close price."""
    return _compute_moving_average(spark, data_dir, "rolling_30day_avg_close")


def candle_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over a rolling window of 30 returns, for the full history."""
    return kpi.with_volatility(materialize(close_returns(spark, data_dir)))


def spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the trailing mean volume, spike threshold and spike flag to each reading."""
    return kpi.with_volume_spikes(
        reusable(spark, data_dir, HOURLY_TIMESERIES, "volume_usd")
    )
