"""Bronze to silver: flatten, cast, validate and deduplicate, keeping the first row per key."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from candlewick.operators.clustering import TableLayout
from candlewick.operators.merge import deduplicate_by_key, union_by_name
from candlewick.operators.quality import (
    MAX_DROP_FRACTION,
    DropRateError,
    Rule,
    check_drop_rate,
    passes_rules,
    require_columns,
)
from candlewick.operators.slices import filter_after_cursor, exclude_loads
from candlewick.plans import flatten
from candlewick.plans.declared import DeclaredTable
from candlewick.plans.flatten import LINEAGE_COLUMNS
from candlewick.session import run_in_parallel, materialize, settings_held
from candlewick.sources import feeds
from candlewick.sources.cursors import instant_of
from candlewick.sources.feeds import LOADED_AT, Feed
from candlewick.sources.lake import Lake
from candlewick.sources.merges import insert_new_keys
from candlewick.sources.run_log import Run
from candlewick.sources.table import Table

# Flattening expands envelopes to roughly 40 times their size on disk.
FLATTEN_TASK_BYTES = 8 * 2**20


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the scan partition size so each task can sort its flattened rows in memory.
    With Spark's default of 128 MB, those rows, duplicates included, would spill to disk.
    """
    return settings_held(
        spark, {"spark.sql.files.maxPartitionBytes": FLATTEN_TASK_BYTES}
    )


@dataclass(frozen=True, kw_only=True)
class SilverTable(DeclaredTable):
    """Definition of a silver table: its source feed, flattening logic and data quality rules."""

    layer: str = "silver"
    feed: Feed
    flatten: Callable[..., DataFrame]
    rules: tuple[Rule, ...]
    max_drop_fraction: float = MAX_DROP_FRACTION

    def kept(self, bronze_df: DataFrame) -> DataFrame:
        """Return the flattened rows that pass the quality rules, including duplicates."""
        return self.flatten(bronze_df).filter(passes_rules(self.rules))

    def winners(self, bronze_df: DataFrame) -> DataFrame:
        """Return the first valid row for each key, with its lineage columns.

        The earliest load takes precedence, as it does across runs, so the result does not
        depend on how loads are batched into runs.
        """
        return deduplicate_by_key(self.kept(bronze_df), self.key, LINEAGE_COLUMNS)

    def rows(self, bronze_df: DataFrame) -> DataFrame:
        """Return the silver rows for `bronze_df`, without lineage or audit columns."""
        return self.winners(bronze_df).drop(*LINEAGE_COLUMNS)


_HAS_ID = Rule("no_id", "coin_id IS NOT NULL")

MARKET_SNAPSHOT = SilverTable(
    name="market_snapshot",
    feed=feeds.MARKETS,
    flatten=flatten.flatten_markets,
    rules=(
        _HAS_ID,
        Rule("no_time", "snapshot_date IS NOT NULL"),
        Rule("bad_price", "current_price_usd > 0"),
        Rule("bad_cap", "market_cap_usd > 0"),
        Rule(
            "bad_change",
            "price_change_pct_24h IS NULL OR abs(price_change_pct_24h) <= 10000",
        ),
    ),
    key=("coin_id", "snapshot_date"),
    layout=TableLayout("coin_id", "snapshot_date"),
)
OHLC_HISTORY = SilverTable(
    name="ohlc_history",
    feed=feeds.CANDLES,
    flatten=flatten.flatten_candles,
    rules=(
        _HAS_ID,
        Rule("no_time", "ohlc_timestamp IS NOT NULL"),
        Rule("bad_open", "open_price >= 0"),
        Rule("bad_close", "close_price >= 0"),
        Rule("high_below_low", "(high_price >= low_price) IS NOT FALSE"),
    ),
    key=("coin_id", "ohlc_timestamp"),
    layout=TableLayout("coin_id", "ohlc_date"),
)
HOURLY_TIMESERIES = SilverTable(
    name="hourly_timeseries",
    feed=feeds.CHARTS,
    flatten=flatten.flatten_chart,
    rules=(
        _HAS_ID,
        Rule("no_time", "hour_timestamp IS NOT NULL"),
        Rule("bad_price", "price_usd > 0"),
        Rule("bad_volume", "volume_usd IS NULL OR volume_usd >= 0"),
    ),
    key=("coin_id", "hour_timestamp"),
    layout=TableLayout("coin_id", "hour_timestamp"),
)
TRENDING_COINS = SilverTable(
    name="trending_coins",
    feed=feeds.TRENDING,
    flatten=flatten.flatten_trending,
    rules=(
        _HAS_ID,
        Rule("no_time", "trend_run_date IS NOT NULL"),
        Rule("no_name", "coin_name IS NOT NULL"),
        Rule("bad_position", "trend_position >= 1"),
    ),
    key=("trend_run_date", "coin_id"),
    layout=TableLayout(time="trend_run_date"),
)
GLOBAL_STATS = SilverTable(
    name="global_stats",
    feed=feeds.GLOBAL,
    flatten=flatten.flatten_global,
    rules=(
        Rule("no_time", "stats_timestamp IS NOT NULL"),
        Rule("bad_cap", "total_market_cap_usd > 0"),
        Rule(
            "bad_dominance",
            "btc_dominance_pct IS NULL OR btc_dominance_pct BETWEEN 0 AND 100",
        ),
        Rule("bad_count", "active_cryptos IS NULL OR active_cryptos >= 1"),
    ),
    key=("stats_date",),
    layout=TableLayout(time="stats_date"),
)

SILVER_TABLES = (
    MARKET_SNAPSHOT,
    OHLC_HISTORY,
    HOURLY_TIMESERIES,
    TRENDING_COINS,
    GLOBAL_STATS,
)


@dataclass
class LoadCounts:
    """Row counts at each stage of a load."""

    envelopes_read: int = 0
    rows_from_bronze: int = 0
    rows_after_quality_filter: int = 0
    rows_after_dedup: int = 0
    merge_rows_before: int = 0
    merge_rows_after: int = 0
    merge_rows_inserted: int = 0


class SilverLoad:
    """A single run of a silver job. `funnel` holds row counts even if the drop-rate check fails."""

    def __init__(self, lake: Lake, target: SilverTable, run: Run):
        self._lake = lake
        self._target = target
        self._run = run
        self.table = target.table(lake)
        self.funnel = LoadCounts()

    def run(self, bronze_df: DataFrame | None = None) -> Table:
        """Incrementally load `bronze_df`, which defaults to the feed's bronze table in the lake.

        The cursor advances only after the merge. If a run fails between the two, the next run
        reprocesses the batch, and the idempotent merge inserts no duplicates.
        """
        feed = self._target.feed
        with self._lake.log.record(
            self._target.layer, self._target.name, self._run
        ) as summary:
            try:
                latest_load_ts = self.merge(
                    self._lake.bronze(feed).read() if bronze_df is None else bronze_df
                )
            finally:
                summary.update(bronze_source=feed.table, **asdict(self.funnel))
            self._lake.cursors.advance(feed.table, latest_load_ts, self._run.instant)
            summary["rows_compacted"] = self.table.compact()
        return self.table

    def merge(self, bronze_df: DataFrame) -> datetime | None:
        """Validate and insert the rows after the cursor, and return their latest load timestamp."""
        target, metrics = self._target, self.funnel
        require_columns(target.feed.table, bronze_df, target.feed.required)
        batch_df = filter_after_cursor(
            bronze_df, self._lake.cursors.get(target.feed.table)
        )
        excluded_loads = self._lake.withdrawn.get(target.feed.table)
        flattened_df = target.flatten(exclude_loads(batch_df, excluded_loads))
        deduped_df = deduplicate_by_key(
            flattened_df.filter(passes_rules(target.rules)), target.key, LINEAGE_COLUMNS
        )

        jobs = partial(self._count, batch_df, flattened_df), partial(
            materialize, deduped_df.drop(*LINEAGE_COLUMNS)
        )
        with limit_scan_partition_size(bronze_df.sparkSession):
            latest_load_ts, deduped_df = run_in_parallel(
                bronze_df.sparkSession, lambda job: job(), jobs
            )
        try:
            check_drop_rate(
                target.name,
                metrics.rows_from_bronze,
                metrics.rows_after_quality_filter,
                target.max_drop_fraction,
            )
        except DropRateError:
            metrics.rows_after_dedup = deduped_df.count()
            raise

        output_df = target.stamped(deduped_df, self._run)
        if metrics.rows_after_quality_filter or not self.table.exists():
            merge_counts = insert_new_keys(self.table, output_df, target.key)
            metrics.rows_after_dedup = merge_counts.offered
            metrics.merge_rows_inserted = merge_counts.inserted
            metrics.merge_rows_after = merge_counts.after
        return latest_load_ts

    def _count(self, batch_df: DataFrame, flattened_df: DataFrame) -> datetime | None:
        """Record the drop-rate check's counts in one job and return the latest load timestamp."""
        validity_df = flattened_df.select(
            passes_rules(self._target.rules).alias("is_kept")
        )
        envelope_count, row_count, valid_count, latest_load_micros = (
            union_by_name([batch_df.select(LOADED_AT), validity_df])
            .agg(
                count(LOADED_AT),
                count_if(col(LOADED_AT).isNull()),
                count_if("is_kept"),
                F.max(unix_micros(LOADED_AT)),
            )
            .first()
        )
        self.funnel.envelopes_read = envelope_count
        self.funnel.rows_from_bronze = row_count
        self.funnel.rows_after_quality_filter = valid_count
        self.funnel.merge_rows_before = self.funnel.merge_rows_after = (
            self.table.row_count()
        )
        return instant_of(latest_load_micros)
