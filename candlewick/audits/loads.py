"""Audits of bronze loads: contents, latency and completeness."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    min_by,
    unix_seconds,
)

from candlewick.functions.conversions import SECONDS_PER_DAY, utc_date
from candlewick.operators.merge import union_by_name
from candlewick.operators.ranking import exact_median, build_value_distribution
from candlewick.operators.slices import (
    filter_latest,
    global_max,
    filter_after_cursor,
    get_prior_load_watermarks,
)
from candlewick.plans.flatten import fetch_timestamp
from candlewick.plans.silver import HOURLY_TIMESERIES
from candlewick.session import materialize
from candlewick.sources import feeds
from candlewick.sources.feeds import LOADED_AT, Feed

BronzeTables = Mapping[Feed, DataFrame]

LATE_THRESHOLD_SECONDS = SECONDS_PER_DAY


def _union_bronze_tables(bronze_tables: BronzeTables, *columns: str) -> DataFrame:
    """Union `columns` from all tables and add `source_table`. Columns a table lacks are null."""
    return union_by_name(
        df.select(
            lit(feed.table).alias("source_table"),
            *[c for c in columns if c in df.columns]
        )
        for feed, df in bronze_tables.items()
    ).select("source_table", *columns)


def get_latest_loads(bronze_tables: BronzeTables) -> DataFrame:
    """Return the files in each table's most recent load."""
    latest_by_feed = {
        feed: filter_latest(df, LOADED_AT) for feed, df in bronze_tables.items()
    }
    return _union_bronze_tables(
        latest_by_feed,
        "source_file_path",
        LOADED_AT,
        "ingestion_timestamp",
        "pipeline_run_id",
        "coin_id",
    )


def find_pending_files(
    bronze_tables: BronzeTables, cursors: Mapping[Feed, datetime | None]
) -> DataFrame:
    """Return the files not yet processed by the silver jobs, with the old and new cursor values."""
    pending_by_feed = {}
    for feed, df in bronze_tables.items():
        batch_df = filter_after_cursor(df, cursors[feed])
        pending_by_feed[feed] = batch_df.select(
            "*",
            lit(cursors[feed]).cast("timestamp").alias("old_cursor"),
            global_max(batch_df, LOADED_AT).alias("new_cursor"),
        )
    metadata_cols = ("source_file_path", LOADED_AT, "pipeline_run_id", "coin_id")
    return _union_bronze_tables(
        pending_by_feed, *metadata_cols, "old_cursor", "new_cursor"
    )


def compute_load_latency(bronze_tables: BronzeTables) -> DataFrame:
    """Compute the latency from fetch to first load, and count reloaded files, per feed and day."""
    delay = col("delay")
    group_cols = ["source_table", "load_date"]
    files_df = materialize(
        _union_bronze_tables(
            bronze_tables, "source_file_path", LOADED_AT, "ingestion_timestamp"
        )
        .withColumn("delay", unix_seconds(LOADED_AT) - unix_seconds(fetch_timestamp()))
        .groupBy("source_table", "source_file_path")
        .agg(
            utc_date(F.min(LOADED_AT)).alias("load_date"),
            min_by(delay, LOADED_AT).alias("delay"),
            count("*").alias("copies"),
        )
        .drop("source_file_path")
    )
    counts_df = files_df.groupBy(*group_cols).agg(
        count("*").alias("files"),
        count_if(delay.isNull()).alias("undated_files"),
        count_if(delay > LATE_THRESHOLD_SECONDS).alias("late_files"),
        count_if(col("copies") > 1).alias("repeated_files"),
    )
    latency_df = (
        build_value_distribution(files_df, group_cols, "delay")
        .groupBy(*group_cols)
        .agg(
            exact_median("delay").alias("median_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    return counts_df.join(latency_df, group_cols)


def check_collector_completeness(bronze_tables: BronzeTables) -> DataFrame:
    """Report, per collector run, which feeds reached bronze and how many listed coins lack files."""
    listed_df = bronze_tables[feeds.MARKETS].withColumn(
        "coin_id", explode_outer("payload.id")
    )
    run_coins_df = _union_bronze_tables(
        {**bronze_tables, feeds.MARKETS: listed_df}, "pipeline_run_id", "coin_id"
    )
    coverage_df = (
        run_coins_df.filter(col("pipeline_run_id").isNotNull())
        .groupBy("pipeline_run_id", "coin_id")
        .agg(
            *[
                bool_or(col("source_table") == feed.table).alias(feed.table)
                for feed in bronze_tables
            ]
        )
    )
    in_feed = {feed: col(feed.table) for feed in bronze_tables}
    has_coin_id = col("coin_id").isNotNull()
    is_listed = has_coin_id & in_feed[feeds.MARKETS]
    has_files = in_feed[feeds.CANDLES] | in_feed[feeds.CHARTS]
    return coverage_df.groupBy("pipeline_run_id").agg(
        count_if(is_listed).alias("coins_listed"),
        count_if(is_listed & ~in_feed[feeds.CANDLES]).alias("missing_ohlc"),
        count_if(is_listed & ~in_feed[feeds.CHARTS]).alias("missing_chart"),
        count_if(has_coin_id & has_files & ~is_listed).alias("unlisted_coins"),
        bool_or(in_feed[feeds.MARKETS]).alias("has_markets"),
        bool_or(in_feed[feeds.TRENDING]).alias("has_trending"),
        bool_or(in_feed[feeds.GLOBAL]).alias("has_global"),
    )


def count_inserts_per_load(charts_df: DataFrame) -> DataFrame:
    """Count the rows that each load of chart files would add to the insert-only hourly table.

    A key is inserted by the first load that contains it, so all loads are evaluated in one pass
    without being replayed. An insert is late if the coin already had a later reading.
    """
    load_keys_df = materialize(
        HOURLY_TIMESERIES.kept(charts_df)
        .select("coin_id", "hour_timestamp", LOADED_AT)
        .distinct()
    )
    inserts_df = (
        load_keys_df.groupBy("coin_id", "hour_timestamp")
        .agg(F.min(LOADED_AT).alias(LOADED_AT))
        .join(
            get_prior_load_watermarks(load_keys_df, "coin_id", "hour_timestamp"),
            ["coin_id", LOADED_AT],
        )
    )
    is_late = col("hour_timestamp") < col("reached")
    events_df = union_by_name(
        [
            charts_df.select(LOADED_AT),
            load_keys_df.select(LOADED_AT, lit(True).alias("offered")),
            inserts_df.select(
                LOADED_AT, lit(True).alias("inserted"), is_late.alias("late")
            ),
        ]
    )
    load_stats_df = events_df.groupBy(LOADED_AT).agg(
        count_if("offered").alias("keys_offered"),
        count_if("inserted").alias("rows_inserted"),
        (count_if("offered") - count_if("inserted")).alias("keys_ignored"),
        count_if("late").alias("rows_late"),
    )
    running_total = F.sum("rows_inserted").over(Window.orderBy(LOADED_AT))
    return load_stats_df.withColumns(
        {
            "rows_before": running_total - col("rows_inserted"),
            "rows_after": running_total,
        }
    )
