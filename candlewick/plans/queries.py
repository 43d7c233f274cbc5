"""Run a single job on a data folder in a scratch lake and return its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit

from candlewick.operators.merge import union_by_name
from candlewick.plans import gold, kpi, silver
from candlewick.plans.computed import computed
from candlewick.plans.derived import DashboardTable, HistoryTable
from candlewick.plans.landing import land_responses, unwrap_envelopes
from candlewick.plans.silver import SilverLoad, SilverTable
from candlewick.session import run_in_parallel, create_local_dataframe
from candlewick.sources import feeds
from candlewick.sources.dataset import Dataset
from candlewick.sources.feeds import FEEDS, LOADED_AT, Feed
from candlewick.sources.lake import Lake
from candlewick.sources.run_log import Run
from candlewick.sources.schemas import iter_leaf_fields

MAIN_ARRAY_PATHS = {
    feeds.MARKETS: "payload",
    feeds.CANDLES: "payload",
    feeds.CHARTS: "payload.prices",
    feeds.TRENDING: "payload.coins",
}


def landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid API responses to the landing zone and read the envelopes back."""
    lake = Lake.scratch(spark)
    land_responses(lake, Dataset(spark, data_dir).api_responses(), Run())
    return unwrap_envelopes(lake.landing.read())


def landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid API responses and count the saved files and failed calls per feed."""
    counts_by_feed = land_responses(
        Lake.scratch(spark), Dataset(spark, data_dir).api_responses(), Run()
    )
    return create_local_dataframe(
        spark,
        [
            (feed, counts["files_saved"], counts["failed_calls"])
            for feed, counts in counts_by_feed.items()
        ],
        "feed string, files_saved bigint, failed_calls bigint",
    )


def _payload_size(feed: Feed) -> Column:
    return (
        array_size(MAIN_ARRAY_PATHS[feed])
        if feed in MAIN_ARRAY_PATHS
        else lit(None).cast("int")
    )


def _load_silver(spark: SparkSession, data_dir: str, target: SilverTable) -> DataFrame:
    bronze_df = Dataset(spark, data_dir).bronze(target.feed)
    return SilverLoad(Lake.scratch(spark), target, Run()).run(bronze_df).read()


def silver_market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated quote per coin and day."""
    return _load_silver(spark, data_dir, silver.MARKET_SNAPSHOT)


def silver_ohlc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated OHLC candle per coin and timestamp."""
    return _load_silver(spark, data_dir, silver.OHLC_HISTORY)


def silver_hourly_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated price, market cap and volume record per coin and timestamp."""
    return _load_silver(spark, data_dir, silver.HOURLY_TIMESERIES)


def silver_trending_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated row per day and trending coin."""
    return _load_silver(spark, data_dir, silver.TRENDING_COINS)


def silver_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated row of global market statistics per day."""
    return _load_silver(spark, data_dir, silver.GLOBAL_STATS)


def _publish(
    spark: SparkSession, data_dir: str, target: HistoryTable | DashboardTable
) -> DataFrame:
    lake = Lake.scratch(spark)

    def write_input_table(source: SilverTable | HistoryTable) -> None:
        source.table(lake).append(computed(spark, data_dir, source), loose=True)

    run_in_parallel(spark, write_input_table, target.inputs)
    return target.update(lake, Run()).read()


def gold_daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's daily range, top-five flags, market share and distance from its high."""
    return _publish(spark, data_dir, gold.DAILY_MARKET_SUMMARY)


def gold_ohlc_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OHLC candles enriched with shape metrics, moving averages and returns."""
    return _publish(spark, data_dir, gold.OHLC_ENRICHED)


def gold_trending_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trending coins, flagging those that were also tracked on the same day."""
    return _publish(spark, data_dir, gold.TRENDING_ENRICHED)


def gold_global_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily market dominance breakdown and market sentiment."""
    return _publish(spark, data_dir, gold.GLOBAL_DAILY)


def kpi_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's coins with the latest global market statistics."""
    return _publish(spark, data_dir, kpi.MARKET_OVERVIEW)


def kpi_gainers_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ranks, price directions and badges for the last 30 days."""
    return _publish(spark, data_dir, kpi.GAINERS_LOSERS)


def kpi_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 90 days of candles with rolling volatility and coin names."""
    return _publish(spark, data_dir, kpi.VOLATILITY)


def kpi_trending_widget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's trending coins."""
    return _publish(spark, data_dir, kpi.TRENDING_WIDGET)


def kpi_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hourly history with volume spikes, coin names and market context."""
    return _publish(spark, data_dir, kpi.PRICE_TRENDS)
