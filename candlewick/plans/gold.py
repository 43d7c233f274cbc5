"""Silver to gold: history tables with the derived metrics that reports and dashboards use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from candlewick.functions import measures
from candlewick.functions.measures import percent_change, percent_of
from candlewick.operators.backlog import (
    find_pending_dates,
    find_pending_days_with_lookback,
)
from candlewick.operators.clustering import TableLayout
from candlewick.operators.lookups import flag_members, prevent_broadcast
from candlewick.operators.ranking import daily_totals, flag_daily_top, with_share
from candlewick.operators.series import with_previous_value, with_trailing_means
from candlewick.plans.derived import HistoryTable
from candlewick.plans.flatten import CANDLE_PRICES
from candlewick.plans.silver import (
    GLOBAL_STATS,
    MARKET_SNAPSHOT,
    OHLC_HISTORY,
    TRENDING_COINS,
)

TOP_MOVERS = 5
MOVING_AVERAGE_DAYS = {"rolling_7day_avg_close": 7, "rolling_30day_avg_close": 30}


def mover_sort_orders(unknown_change_loses: bool = True) -> dict[str, Column]:
    """Return the sort order for each top-five flag. Only rank matters, not the sign of the change.

    By default a null price change sorts lowest, so that coin takes one of the top loser slots.
    """
    change = col("price_change_pct_24h")
    return {
        "is_top5_gainer": change.desc_nulls_last(),
        "is_top5_loser": (
            change.asc() if unknown_change_loses else change.asc_nulls_last()
        ),
    }


def quote_measures() -> dict[str, Column]:
    """Return columns for daily range, distance from the all-time high and supply utilisation."""
    return {
        "price_range_24h_usd": col("high_24h_usd") - col("low_24h_usd"),
        "price_to_ath_pct": percent_change(col("current_price_usd"), col("ath_usd")),
        "supply_utilisation_pct": percent_of(
            col("circulating_supply"), col("total_supply")
        ),
    }


def daily_market_summary(
    snapshot: DataFrame, unknown_change_loses: bool = True
) -> DataFrame:
    """Return one row per coin and day with top-five flags, market share and `quote_measures`."""
    sort_orders = mover_sort_orders(unknown_change_loses)
    flagged_df = flag_daily_top(
        snapshot, "snapshot_date", "coin_id", sort_orders, TOP_MOVERS
    )
    totals_df = daily_totals(snapshot, "snapshot_date", "market_cap_usd")
    share_df = with_share(
        flagged_df, totals_df, "snapshot_date", "market_cap_usd", "mkt_cap_share_pct"
    )
    return share_df.withColumns(quote_measures()).select(
        col("snapshot_date").alias("summary_date"),
        "coin_id",
        "name",
        "symbol",
        "current_price_usd",
        "market_cap_usd",
        "market_cap_rank",
        "total_volume_24h_usd",
        "price_range_24h_usd",
        "price_change_pct_24h",
        *sort_orders,
        "mkt_cap_share_pct",
        "price_to_ath_pct",
        "supply_utilisation_pct",
    )


def with_candle_returns(candles: DataFrame) -> DataFrame:
    """Add `daily_return_pct`: the change from the coin's previous close, at any candle interval."""
    change = percent_change(col("close_price"), col("previous_close"))
    return (
        with_previous_value(
            candles, "coin_id", "ohlc_timestamp", "close_price", "previous_close"
        )
        .withColumn("daily_return_pct", change)
        .drop("previous_close")
    )


def with_moving_averages(
    candles: DataFrame, only_days: DataFrame | None = None, stripes: int | None = None
) -> DataFrame:
    """Add the 7-day and 30-day moving averages of the close price, and `previous_close`."""
    series_cols = ("coin_id", "ohlc_timestamp", "close_price")
    return with_trailing_means(
        candles, *series_cols, MOVING_AVERAGE_DAYS, "previous_close", only_days, stripes
    )


def enrich_candles(
    candles: DataFrame, only_days: DataFrame | None = None, stripes: int | None = None
) -> DataFrame:
    """Add candle metrics, moving averages and returns; `only_days` (coin, date) limits the rows."""
    base_cols = ["coin_id", "ohlc_timestamp", "ohlc_date", *CANDLE_PRICES]
    open_, high, low, close = map(col, CANDLE_PRICES)
    metrics = measures.candle_metrics(open_, high, low, close)
    return with_moving_averages(candles.select(*base_cols), only_days, stripes).select(
        *base_cols,
        *[value.alias(name) for name, value in metrics.items()],
        percent_change(close, open_).alias("pct_change_in_period"),
        *MOVING_AVERAGE_DAYS,
        percent_change(close, col("previous_close")).alias("daily_return_pct"),
    )


def enrich_trending(trending: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Flag trending coins that appear in the same day's cleaned snapshot, regardless of rank."""
    entries_df = trending.select(
        "trend_run_date",
        "trend_position",
        "coin_id",
        "coin_name",
        "coin_symbol",
        "market_cap_rank",
        "coin_price",
        "price_change_24h_percent",
    )
    tracked_df = prevent_broadcast(
        snapshot.withColumnRenamed("snapshot_date", "trend_run_date")
    )
    return flag_members(
        entries_df, tracked_df, ["trend_run_date", "coin_id"], "is_also_top50"
    )


def global_daily(stats: DataFrame) -> DataFrame:
    """Return the daily global market stats with the dominance split and market sentiment."""
    dominance_cols = measures.dominance_split(
        col("btc_dominance_pct"), col("eth_dominance_pct")
    )
    return stats.withColumns(dominance_cols).select(
        "stats_date",
        "total_market_cap_usd",
        "total_volume_24h_usd",
        "btc_dominance_pct",
        "eth_dominance_pct",
        *dominance_cols,
        "active_cryptos",
        "market_cap_change_pct_24h",
        measures.market_sentiment(col("market_cap_change_pct_24h")).alias(
            "market_sentiment"
        ),
    )


def _derive_pending_summaries(published: DataFrame, snapshot: DataFrame) -> DataFrame:
    date_col = "snapshot_date"
    pending = find_pending_dates(
        snapshot, published.withColumnRenamed("summary_date", date_col), date_col
    )
    return daily_market_summary(pending.select(snapshot, date_col))


def _derive_pending_candles(published: DataFrame, candles: DataFrame) -> DataFrame:
    lookback_days = max(MOVING_AVERAGE_DAYS.values())
    pending, lookback = find_pending_days_with_lookback(
        candles, published, "coin_id", "ohlc_date", lookback_days
    )
    return enrich_candles(lookback.select(candles, "ohlc_date"), pending.rows)


def _derive_pending_trending(
    published: DataFrame, trending: DataFrame, snapshot: DataFrame
) -> DataFrame:
    date_col = "trend_run_date"
    pending = find_pending_dates(trending, published, date_col)
    return enrich_trending(
        pending.select(trending, date_col), pending.select(snapshot, "snapshot_date")
    )


DAILY_MARKET_SUMMARY = HistoryTable(
    name="daily_market_summary",
    inputs=(MARKET_SNAPSHOT,),
    derive=daily_market_summary,
    catch_up=_derive_pending_summaries,
    guide=lambda snapshot: snapshot.withColumnRenamed("snapshot_date", "summary_date"),
    key=("coin_id", "summary_date"),
    layout=TableLayout("coin_id", "summary_date"),
)
OHLC_ENRICHED = HistoryTable(
    name="ohlc_enriched",
    inputs=(OHLC_HISTORY,),
    derive=enrich_candles,
    catch_up=_derive_pending_candles,
    stripe_rows=500_000,
    key=("coin_id", "ohlc_timestamp"),
    layout=TableLayout("coin_id", "ohlc_date"),
)
TRENDING_ENRICHED = HistoryTable(
    name="trending_enriched",
    inputs=(TRENDING_COINS, MARKET_SNAPSHOT),
    derive=enrich_trending,
    catch_up=_derive_pending_trending,
    rereads_inputs=False,
    key=("trend_run_date", "coin_id"),
    layout=TableLayout(time="trend_run_date"),
)
GLOBAL_DAILY = HistoryTable(
    name="global_daily",
    inputs=(GLOBAL_STATS,),
    derive=global_daily,
    catch_up=lambda published, stats: global_daily(stats),
    rereads_inputs=False,
    key=("stats_date",),
    layout=TableLayout(time="stats_date"),
)

GOLD_TABLES = (DAILY_MARKET_SUMMARY, OHLC_ENRICHED, TRENDING_ENRICHED, GLOBAL_DAILY)
