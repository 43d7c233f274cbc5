"""Audit queries that run against a lake or an export."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.audits import files, loads, series
from candlewick.operators.merge import union_by_name
from candlewick.plans.computed import computed, reusable
from candlewick.plans.replays import gold_second_run
from candlewick.plans.silver import (
    HOURLY_TIMESERIES,
    MARKET_SNAPSHOT,
    OHLC_HISTORY,
    SILVER_TABLES,
)
from candlewick.sources.dataset import Dataset
from candlewick.sources.feeds import CANDLES, CHARTS, MARKETS
from candlewick.sources.lake import Lake
from candlewick.sources.run_log import Run


def ingestion_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coins collected, successful feeds and failed attempts per collector run."""
    return files.summarize_collector_runs(Dataset(spark, data_dir).api_responses())


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls that succeeded on retry or failed every attempt, per feed and day."""
    return files.summarize_call_outcomes(Dataset(spark, data_dir).api_responses())


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landing files to a scratch lake and classify each as readable, corrupt or ignored."""
    landing = Lake.scratch(spark).landing
    landing.save(Dataset(spark, data_dir).landing_files())
    return files.classify_landing_files(landing.read_everything())


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landing files for the columns required by the silver jobs."""
    return files.count_missing_required_columns(
        Dataset(spark, data_dir).landing_files()
    )


def table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's landing files would produce five valid bronze tables."""
    return files.validate_daily_files(Dataset(spark, data_dir).landing_files())


def global_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global market cap and volume per day and currency."""
    return files.unpivot_totals_by_currency(Dataset(spark, data_dir).landing_files())


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files in each bronze table's most recent load."""
    return loads.get_latest_loads(Dataset(spark, data_dir).all_bronze())


def incremental_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows loaded after each feed's cursor."""
    dataset = Dataset(spark, data_dir)
    return loads.find_pending_files(dataset.all_bronze(), dataset.cursors())


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from fetch to load, per feed and day."""
    return loads.compute_load_latency(Dataset(spark, data_dir).all_bronze())


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each collector run was fully loaded into bronze."""
    return loads.check_collector_completeness(Dataset(spark, data_dir).all_bronze())


def late_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate and late-arriving keys in each load of chart files."""
    return loads.count_inserts_per_load(Dataset(spark, data_dir).bronze(CHARTS))


def restated_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles that the provider delivered in more than one version."""
    return series.find_restated_candles(Dataset(spark, data_dir).bronze(CANDLES))


def series_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chart files where zipping the arrays by index drops or misaligns data points."""
    return series.find_misaligned_charts(Dataset(spark, data_dir).bronze(CHARTS))


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins for which the provider served quotes more than an hour old."""
    return series.find_stale_quotes(Dataset(spark, data_dir).bronze(MARKETS))


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly time series that need a backfill."""
    return series.find_hourly_gaps(
        reusable(spark, data_dir, HOURLY_TIMESERIES, "price_usd")
    )


def candle_price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile chart prices with the candles that cover them."""
    return series.reconcile_prices_with_candles(
        computed(spark, data_dir, HOURLY_TIMESERIES),
        computed(spark, data_dir, OHLC_HISTORY),
    )


def snapshot_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily quotes with the chart price as of each quote's timestamp."""
    return series.reconcile_snapshots_with_chart(
        computed(spark, data_dir, MARKET_SNAPSHOT),
        computed(spark, data_dir, HOURLY_TIMESERIES),
    )
