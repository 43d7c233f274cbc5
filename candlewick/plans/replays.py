"""Replay a data folder's history over multiple runs to demonstrate incremental processing.

The folder's cursors split its loads into already processed and pending loads.
"""

from contextlib import suppress
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    desc,
    lit,
    posexplode,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from candlewick.functions.conversions import as_double, utc_date
from candlewick.functions.nested import conform_to_schema
from candlewick.operators.lookups import (
    broadcast_if_small,
    flag_members,
    prevent_broadcast,
)
from candlewick.operators.merge import deduplicate_by_key, union_by_name
from candlewick.operators.quality import DropRateError
from candlewick.operators.slices import (
    global_min,
    filter_after_cursor,
    filter_through_cursor,
)
from candlewick.plans.bronze import (
    append_documents,
    ingest_feed,
    loadable_files,
    readable_files,
)
from candlewick.plans.flatten import CANDLE_PRICES, LINEAGE_COLUMNS
from candlewick.plans.gold import DAILY_MARKET_SUMMARY, OHLC_ENRICHED
from candlewick.plans.silver import (
    HOURLY_TIMESERIES,
    MARKET_SNAPSHOT,
    OHLC_HISTORY,
    SILVER_TABLES,
    LoadCounts,
    SilverLoad,
    SilverTable,
    limit_scan_partition_size,
)
from candlewick.session import run_in_parallel, create_local_dataframe, materialize
from candlewick.sources.dataset import Dataset
from candlewick.sources.feeds import CANDLES, LOADED_AT, MARKETS
from candlewick.sources.lake import Lake
from candlewick.sources.merges import upsert
from candlewick.sources.run_log import Run

SMALL_FILES_PER_CORE = 4


def _consecutive_runs(num_runs: int) -> list[Run]:
    start = Run().instant
    return [
        Run(instant=start + timedelta(microseconds=offset))
        for offset in range(num_runs)
    ]


def _run_number(timestamp_col: str, runs: list[Run]) -> Column:
    """Return the 1-based index of the run whose timestamp matches `timestamp_col`."""
    return array_position(lit([run.instant for run in runs]), col(timestamp_col)).cast(
        "int"
    )


def split_at_cursor(
    dataset: Dataset, table: SilverTable
) -> tuple[DataFrame, DataFrame]:
    """Split a silver table's rows into those loaded up to the cursor and those loaded after it."""
    cursor = dataset.cursors()[table.feed]
    deduped_df = materialize(
        table.winners(dataset.bronze(table.feed)).drop(*LINEAGE_COLUMNS[1:])
    )
    processed_df = filter_through_cursor(deduped_df, cursor)
    pending_df = filter_after_cursor(deduped_df, cursor)
    return processed_df.drop(LOADED_AT), pending_df.drop(LOADED_AT)


def silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the OHLC job four times: an initial load, a run interrupted between the merge and the
    cursor update, a restart, and a rerun. No rows are lost or duplicated."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    bronze_df = dataset.bronze(CANDLES)
    steps = [
        (SilverLoad.run, filter_through_cursor(bronze_df, dataset.cursors()[CANDLES])),
        (SilverLoad.merge, bronze_df),
        (SilverLoad.run, bronze_df),
        (SilverLoad.run, bronze_df),
    ]
    results = []
    for run_number, (step, input_df) in enumerate(steps, 1):
        load = SilverLoad(lake, OHLC_HISTORY, Run())
        with suppress(DropRateError):
            step(load, input_df)
        metrics = load.funnel
        cursor = lake.cursors.get(CANDLES.table)
        counts = (
            metrics.envelopes_read,
            metrics.merge_rows_inserted,
            metrics.merge_rows_after,
        )
        results.append((run_number, *counts, cursor))
    return create_local_dataframe(
        spark,
        results,
        "run_number int, envelopes_read bigint, rows_inserted bigint, rows_after bigint, "
        "cursor_after timestamp",
    )


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five silver jobs on the loads after their cursors and return the run log."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    run = Run()
    cursors = dataset.cursors()
    lake.cursors.table.replace(dataset.cursor_table())

    def seed_and_load(target: SilverTable) -> None:
        bronze_df = dataset.bronze(target.feed)
        processed_df = target.rows(
            filter_through_cursor(bronze_df, cursors[target.feed])
        )
        with limit_scan_partition_size(spark):
            target.table(lake).append(target.stamped(processed_df, run))
        with suppress(DropRateError):
            SilverLoad(lake, target, run).run(bronze_df)

    run_in_parallel(spark, seed_and_load, SILVER_TABLES)
    count_fields = [f"{field.name} bigint" for field in fields(LoadCounts)]
    metadata_fields = [
        "bronze_source string",
        "run_id string",
        "run_timestamp_utc timestamp",
    ]
    schema = ", ".join([*metadata_fields, *count_fields, "status string"])
    return lake.log.read(SilverTable.layer, schema).drop("envelopes_read")


def cursor_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each bronze table's latest load time into the cursor table and report the action."""
    dataset = Dataset(spark, data_dir)
    cursors = Lake.scratch(spark).cursors
    cursors.table.replace(dataset.cursor_table())
    before_df = cursors.table.read().select(
        "source_table", col("last_processed_ts").alias("before")
    )
    loads_df = union_by_name(
        bronze_df.select(lit(feed.table).alias("source_table"), LOADED_AT)
        for feed, bronze_df in dataset.all_bronze().items()
    )
    updates_df = loads_df.groupBy("source_table").agg(
        F.max(LOADED_AT).alias("last_processed_ts")
    )
    cursors.advance_all(updates_df, Run().instant)
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("before") < col("last_processed_ts"), "updated")
        .otherwise("unchanged")
    )
    after_df = cursors.table.read()
    return after_df.join(before_df, "source_table", "left").select(
        *after_df.columns, action.alias("action")
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prices from the pending loads into the existing OHLC history."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    bronze_df = dataset.bronze(CANDLES)
    cursor = dataset.cursors()[CANDLES]
    key = OHLC_HISTORY.key
    table = OHLC_HISTORY.table(lake)
    pending_df = OHLC_HISTORY.kept(filter_after_cursor(bronze_df, cursor))
    updates_df = materialize(
        deduplicate_by_key(pending_df, key, [*map(desc, LINEAGE_COLUMNS)]).drop(
            *LINEAGE_COLUMNS
        )
    )
    table.append(OHLC_HISTORY.rows(filter_through_cursor(bronze_df, cursor)))
    upsert_keys_df = flag_members(
        updates_df.select(*key), prevent_broadcast(table.read()), key, "was_stored"
    )

    with lake.log.record(OHLC_HISTORY.layer, OHLC_HISTORY.name, Run()) as summary:
        inserted_count = upsert(table, updates_df, key, update=CANDLE_PRICES)
        summary.update(
            rows_inserted=inserted_count,
            rows_updated=updates_df.count() - inserted_count,
        )

    was_stored = col("was_stored")
    action = (
        when(was_stored, "updated").when(~was_stored, "inserted").otherwise("unchanged")
    )
    flagged_df = table.read().join(prevent_broadcast(upsert_keys_df), list(key), "left")
    return flagged_df.select(
        *key, *CANDLE_PRICES, "pipeline_run_id", action.alias("action")
    )


def gold_second_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary after two runs. Existing rows are not updated, so a date with
    late-arriving coins can have more than five top gainers and shares totaling over 100%.
    """
    lake = Lake.scratch(spark)
    runs = _consecutive_runs(2)
    snapshot_table = MARKET_SNAPSHOT.table(lake)
    for run, batch_df in zip(
        runs, split_at_cursor(Dataset(spark, data_dir), MARKET_SNAPSHOT)
    ):
        snapshot_table.append(batch_df, loose=True)
        DAILY_MARKET_SUMMARY.update(lake, run)
    summary_df = DAILY_MARKET_SUMMARY.table(lake).read()
    return summary_df.select(
        "summary_date",
        "coin_id",
        "market_cap_usd",
        "price_change_pct_24h",
        "is_top5_gainer",
        "is_top5_loser",
        "mkt_cap_share_pct",
        _run_number("gold_processed_timestamp", runs).alias("written_in_run"),
    )


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the enriched OHLC table after late data arrives, and compare old and new metrics
    for existing candles that are now preceded by a late-arriving candle."""
    lake = Lake.scratch(spark)
    history_table = OHLC_HISTORY.table(lake)
    processed_df, pending_df = split_at_cursor(Dataset(spark, data_dir), OHLC_HISTORY)

    def append_and_rebuild(batch_df: DataFrame, prefix: str) -> DataFrame:
        history_table.append(batch_df, loose=True)
        enriched_df = OHLC_ENRICHED.rebuild(lake, Run()).read()
        return enriched_df.select(
            *OHLC_ENRICHED.key,
            col("rolling_7day_avg_close").alias(f"{prefix}_avg_7d"),
            col("rolling_30day_avg_close").alias(f"{prefix}_avg_30d"),
            col("daily_return_pct").alias(f"{prefix}_return_pct"),
        )

    old_df = append_and_rebuild(processed_df, "old")
    new_df = append_and_rebuild(pending_df, "new")
    earliest_pending_df = pending_df.groupBy("coin_id").agg(
        F.min("ohlc_timestamp").alias("first_gained")
    )
    affected_df = old_df.join(
        broadcast_if_small(earliest_pending_df), "coin_id"
    ).filter(col("ohlc_timestamp") > col("first_gained"))
    comparison_cols = [
        f"{prefix}_{metric}"
        for metric in ("avg_7d", "avg_30d", "return_pct")
        for prefix in ("old", "new")
    ]
    join_keys = list(OHLC_ENRICHED.key)
    return affected_df.join(prevent_broadcast(new_df), join_keys).select(
        *join_keys, *comparison_cols
    )


def compact_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly records as many small files split by load, then compact and cluster them
    to enable data skipping on both coin and time. The rows are unchanged."""
    lake = Lake.scratch(spark)
    target = HOURLY_TIMESERIES
    deduped_df = target.winners(Dataset(spark, data_dir).bronze(target.feed))
    num_files = SMALL_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    fragmented_df = deduped_df.repartition(
        num_files, LOADED_AT, "source_file_path"
    ).drop(*LINEAGE_COLUMNS)
    table = target.table(lake)
    table.append(fragmented_df, loose=True)
    table.compact()
    return table.read()


def append_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate schema evolution: append the version 1.0 market files and then the remaining
    ones to the same table, and read both old and new fields across all rows."""
    table = Lake.scratch(spark).bronze(MARKETS)
    runs = _consecutive_runs(2)
    files_df = readable_files(Dataset(spark, data_dir).landing_files()).filter(
        col("feed") == MARKETS.name
    )
    schema_version = try_variant_get(
        try_parse_json("document"), "$.schema_version", "string"
    )
    is_v1 = schema_version.eqNullSafe("1.0")
    for run, condition in zip(runs, [is_v1, ~is_v1]):
        append_documents(table, MARKETS, files_df.filter(condition), run.instant)

    read_schema = StructType.fromDDL(
        f"source_file_path string, {LOADED_AT} timestamp, collector_region string, "
        "payload array<struct<id: string, market_cap: double, max_supply: double>>"
    )
    return (
        conform_to_schema(table.read(), read_schema)
        .select("*", posexplode("payload").alias("position", "quote"))
        .select(
            "source_file_path",
            "position",
            _run_number(LOADED_AT, runs).alias("append_number"),
            "collector_region",
            col("quote.id").alias("coin_id"),
            as_double(col("quote.market_cap")).alias("market_cap"),
            as_double(col("quote.max_supply")).alias("max_supply"),
        )
    )


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the OHLC feed's file stream three times: after the first day's files arrive, after
    the remaining files arrive, and with no new files. Each file is ingested exactly once.
    """
    lake = Lake.scratch(spark)
    runs = _consecutive_runs(3)
    files_df = materialize(
        loadable_files(Dataset(spark, data_dir).landing_files())
        .filter(col("feed") == CANDLES.name)
        .select("file_path", "content", utc_date("modified_at").alias("arrival_date"))
    )
    is_first_day = col("arrival_date") == global_min(files_df, "arrival_date")
    for run, condition in zip(runs, [is_first_day, ~is_first_day, None]):
        if condition is not None:
            lake.landing.save(files_df.filter(condition))
        ingest_feed(lake, CANDLES, run.instant)

    return lake.envelopes(CANDLES).select(
        "source_file_path",
        _run_number(LOADED_AT, runs).alias("load_run"),
        "coin_id",
        array_size("payload").alias("candles"),
    )
