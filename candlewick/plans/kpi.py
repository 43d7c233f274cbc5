"""The five dashboard tables, each fully refreshed on every run."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import coalesce, col, stddev_samp

from candlewick.functions import measures
from candlewick.functions.conversions import utc_date
from candlewick.operators.clustering import TableLayout
from candlewick.operators.lookups import broadcast_if_small, attach_latest_row
from candlewick.operators.ranking import with_rank
from candlewick.operators.series import apply_series_window, with_rolling_mean
from candlewick.operators.slices import filter_latest, filter_trailing_days
from candlewick.plans.derived import DashboardTable
from candlewick.plans.gold import (
    DAILY_MARKET_SUMMARY,
    GLOBAL_DAILY,
    OHLC_ENRICHED,
    TRENDING_ENRICHED,
)
from candlewick.plans.silver import HOURLY_TIMESERIES, MARKET_SNAPSHOT

MOVER_DAYS = 30
VOLATILITY_DAYS = 90
VOLATILITY_CANDLES = 30
# A week of hourly readings, counted in rows.
SPIKE_HISTORY_ROWS = 168

MARKET_CONTEXT_COLUMNS = (
    "total_market_cap_usd",
    "total_volume_24h_usd",
    "btc_dominance_pct",
    "eth_dominance_pct",
    "altcoin_dominance_pct",
    "btc_eth_combined_pct",
    "active_cryptos",
    "market_cap_change_pct_24h",
    "market_sentiment",
)


def current_names(snapshot: DataFrame) -> DataFrame:
    """Return the id and name of each coin listed on the latest snapshot date."""
    return filter_latest(snapshot, "snapshot_date").select(
        "coin_id", col("name").alias("coin_name")
    )


def with_coin_name(df: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add `coin_name`, falling back to `coin_id` for coins without a current name."""
    joined_df = df.join(broadcast_if_small(current_names(snapshot)), "coin_id", "left")
    return joined_df.withColumn("coin_name", coalesce("coin_name", "coin_id"))


def with_daily_context(readings: DataFrame, market: DataFrame) -> DataFrame:
    """Add the global market stats for each reading's date; null if that date has none."""
    context_df = market.select(
        "stats_date",
        col("total_market_cap_usd").alias("global_market_cap_usd"),
        "btc_dominance_pct",
        "market_sentiment",
    )
    same_day = utc_date("hour_timestamp") == col("stats_date")
    return readings.join(broadcast_if_small(context_df), same_day, "left").drop(
        "stats_date"
    )


def with_volume_spikes(
    readings: DataFrame,
    lookback_rows: int = SPIKE_HISTORY_ROWS,
    multiplier: float = measures.SPIKE_MULTIPLIER,
    stripes: int | None = None,
) -> DataFrame:
    """Flag volumes above `multiplier` times the rolling mean, which includes the current row."""

    def add_avg_volume(chunk_df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_rolling_mean(
            chunk_df, window, "volume_usd", lookback_rows, "avg_volume_7d"
        )

    avg_volume = col("avg_volume_7d")
    series_cols = ("coin_id", "hour_timestamp")
    return apply_series_window(
        readings, *series_cols, add_avg_volume, lookback_rows, stripes=stripes
    ).withColumns(
        {
            "spike_threshold": avg_volume * multiplier,
            "is_volume_spike": measures.is_spike(
                col("volume_usd"), avg_volume, multiplier
            ),
        }
    )


def with_volatility(
    candles: DataFrame,
    window_rows: int = VOLATILITY_CANDLES,
    periods_per_year: float = measures.DAYS_PER_YEAR,
    stripes: int | None = None,
) -> DataFrame:
    """Add annualised sample standard deviation of returns over the last `window_rows` candles."""

    def add_volatility(chunk_df: DataFrame, window: WindowSpec) -> DataFrame:
        stddev = stddev_samp("daily_return_pct").over(
            window.rowsBetween(1 - window_rows, 0)
        )
        return chunk_df.withColumn(
            "annualised_volatility_30d",
            measures.annualise_volatility(stddev, periods_per_year),
        )

    lookback_rows = window_rows - 1
    return apply_series_window(
        candles,
        "coin_id",
        "ohlc_timestamp",
        add_volatility,
        lookback_rows,
        stripes=stripes,
    )


def market_overview(summary: DataFrame, market: DataFrame) -> DataFrame:
    """Return the latest day's coins with the latest global market stats attached."""
    coins_df = filter_latest(summary, "summary_date").select(
        "coin_id",
        col("name").alias("coin_name"),
        "symbol",
        col("current_price_usd").alias("price_usd"),
        "market_cap_usd",
        "market_cap_rank",
        col("total_volume_24h_usd").alias("volume_24h_usd"),
        "price_change_pct_24h",
        "price_range_24h_usd",
        "mkt_cap_share_pct",
        "is_top5_gainer",
        "is_top5_loser",
        "price_to_ath_pct",
        col("summary_date").alias("snapshot_date"),
    )
    return attach_latest_row(coins_df, market, "stats_date", MARKET_CONTEXT_COLUMNS)


def gainers_losers(summary: DataFrame, days: int = MOVER_DAYS) -> DataFrame:
    """Return each coin's daily rank, direction and top-five badge over the last `days`."""
    change = col("price_change_pct_24h")
    recent_df = filter_trailing_days(summary, "summary_date", days)
    return with_rank(
        recent_df, ["summary_date"], "price_change_pct_24h", "gainer_rank_daily"
    ).select(
        col("summary_date").alias("date"),
        col("name").alias("coin_name"),
        "symbol",
        change,
        col("current_price_usd").alias("price_usd"),
        "gainer_rank_daily",
        measures.move_category(change).alias("category"),
        measures.mover_badge(col("is_top5_gainer"), col("is_top5_loser")).alias(
            "gainer_loser_badge"
        ),
    )


def volatility(
    candles: DataFrame,
    snapshot: DataFrame,
    days: int = VOLATILITY_DAYS,
    stripes: int | None = None,
) -> DataFrame:
    """Return the enriched candles of the last `days`, with volatility over those days only."""
    # Join names first: if too large to broadcast, a later join would undo the range partitioning.
    recent_df = with_coin_name(
        filter_trailing_days(candles, "ohlc_date", days), snapshot
    )
    return with_volatility(recent_df, stripes=stripes).select(
        "coin_id",
        "coin_name",
        "ohlc_date",
        "close_price",
        "rolling_7day_avg_close",
        "rolling_30day_avg_close",
        "candle_range",
        "is_bullish",
        "candle_body",
        "daily_return_pct",
        "annualised_volatility_30d",
    )


def trending_widget(trending: DataFrame) -> DataFrame:
    """Return the latest day's trending list."""
    return filter_latest(trending, "trend_run_date").select(
        col("trend_position").alias("trending_position"),
        "coin_name",
        col("coin_symbol").alias("symbol"),
        "market_cap_rank",
        "coin_price",
        "price_change_24h_percent",
        col("is_also_top50").alias("is_in_top50"),
        col("trend_run_date").alias("snapshot_date"),
    )


def price_trends(
    readings: DataFrame,
    market: DataFrame,
    snapshot: DataFrame,
    stripes: int | None = None,
) -> DataFrame:
    """Return the full hourly history with volume spikes, coin names and daily market context."""
    flagged_df = with_volume_spikes(with_coin_name(readings, snapshot), stripes=stripes)
    return with_daily_context(flagged_df, market).select(
        "coin_id",
        "coin_name",
        "hour_timestamp",
        "price_usd",
        "volume_usd",
        "market_cap_usd",
        "avg_volume_7d",
        "spike_threshold",
        "is_volume_spike",
        "global_market_cap_usd",
        "btc_dominance_pct",
        "market_sentiment",
    )


MARKET_OVERVIEW = DashboardTable(
    name="kpi_market_overview",
    inputs=(DAILY_MARKET_SUMMARY, GLOBAL_DAILY),
    derive=market_overview,
    dated_by="snapshot_date",
)
GAINERS_LOSERS = DashboardTable(
    name="kpi_gainers_losers",
    inputs=(DAILY_MARKET_SUMMARY,),
    derive=gainers_losers,
    dated_by="date",
)
VOLATILITY = DashboardTable(
    name="kpi_volatility",
    inputs=(OHLC_ENRICHED, MARKET_SNAPSHOT),
    derive=volatility,
    stripe_rows=1_000_000,
    dated_by="ohlc_date",
    guide=lambda candles: filter_trailing_days(candles, "ohlc_date", VOLATILITY_DAYS),
    layout=TableLayout("coin_id", "ohlc_date", period=None),
)
TRENDING_WIDGET = DashboardTable(
    name="kpi_trending_widget",
    inputs=(TRENDING_ENRICHED,),
    derive=trending_widget,
    dated_by="snapshot_date",
)
PRICE_TRENDS = DashboardTable(
    name="kpi_price_trends",
    inputs=(HOURLY_TIMESERIES, GLOBAL_DAILY, MARKET_SNAPSHOT),
    derive=price_trends,
    stripe_rows=1_000_000,
    dated_by="hour_timestamp",
    layout=TableLayout("coin_id", "hour_timestamp", period=None),
)

KPI_TABLES = (
    MARKET_OVERVIEW,
    GAINERS_LOSERS,
    VOLATILITY,
    TRENDING_WIDGET,
    PRICE_TRENDS,
)
