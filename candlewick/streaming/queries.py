"""Backfill streaming tables by replaying a data directory's loads through the streaming jobs."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros

from candlewick.operators.merge import union_by_name
from candlewick.operators.slices import filter_after_cursor, filter_through_cursor
from candlewick.plans.flatten import LINEAGE_COLUMNS
from candlewick.sources.cursors import instant_of
from candlewick.sources.dataset import Dataset
from candlewick.sources.feeds import CANDLES, CHARTS, LOADED_AT, MARKETS, TRENDING, Feed
from candlewick.sources.lake import Lake
from candlewick.sources.table import Table
from candlewick.streaming import alerts, prices, trending

BACKFILL_BATCHES = 3


def backfill(
    dataset: Dataset,
    feeds: Sequence[Feed],
    job: Callable[[Lake], Table],
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay the loads into a new lake in load order, split into `batches` of similar size.

    The job is restarted after each batch and resumes from its checkpoint.
    """
    lake = Lake.scratch(dataset.spark)
    bronze_by_feed = {feed: dataset.bronze(feed) for feed in feeds}
    quantiles = [(i + 1) / batches for i in range(batches)]
    load_times = union_by_name(df.select(LOADED_AT) for df in bronze_by_feed.values())
    boundaries = load_times.agg(
        percentile_approx(unix_micros(LOADED_AT), quantiles)
    ).first()[0]
    for start, end in pairwise(
        [None, *map(instant_of, sorted(set(boundaries or [0])))]
    ):
        for feed, df in bronze_by_feed.items():
            lake.bronze(feed).append(
                filter_through_cursor(filter_after_cursor(df, start), end), loose=True
            )
        table = job(lake)
    return table.read()


def stream_silver_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the silver candle history using a stream instead of a cursor."""
    return backfill(Dataset(spark, data_dir), [CANDLES], prices.update_candles)


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily price bars per coin from overlapping and late-arriving chart files."""
    return backfill(Dataset(spark, data_dir), [CHARTS], prices.update_daily_bars)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each coin's latest valid quote."""
    return backfill(
        Dataset(spark, data_dir), [MARKETS], prices.update_latest_quotes
    ).drop(*LINEAGE_COLUMNS)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill volume spike alerts as they would have been raised at load time."""
    return backfill(Dataset(spark, data_dir), [CHARTS], alerts.update_spike_alerts)


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each coin's chart fetch sessions."""
    return backfill(Dataset(spark, data_dir), [CHARTS], alerts.update_fetch_sessions)


def stream_trending_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each coin's trending appearance counts over sliding seven-day windows."""
    return backfill(
        Dataset(spark, data_dir), [TRENDING], trending.update_trending_counts
    )


def stream_trending_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trending sightings joined to the latest quote within the preceding hour."""
    return backfill(
        Dataset(spark, data_dir), [TRENDING, MARKETS], trending.update_trending_matches
    )
