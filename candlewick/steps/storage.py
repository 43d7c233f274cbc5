"""Individual steps for landing, ingesting, storing and merging data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, struct, to_json
from pyspark.sql.types import StructType

from candlewick.functions.conversions import file_name
from candlewick.functions.documents import parse_json_documents
from candlewick.functions.nested import conform_to_schema
from candlewick.operators.merge import union_by_name, filter_new_keys
from candlewick.operators.slices import (
    filter_latest,
    filter_after_cursor,
    filter_through_cursor,
)
from candlewick.plans.bronze import audit_columns, ingest_feed, loadable_files
from candlewick.plans.computed import computed
from candlewick.plans.landing import wrap_responses
from candlewick.plans.replays import split_at_cursor
from candlewick.plans.silver import MARKET_SNAPSHOT, OHLC_HISTORY, TRENDING_COINS
from candlewick.session import materialize
from candlewick.sources.dataset import Dataset
from candlewick.sources.feeds import CHARTS, ENVELOPE_FIELDS, LOADED_AT, MARKETS
from candlewick.sources.lake import Lake
from candlewick.sources.merges import insert_new_keys
from candlewick.sources.run_log import Run


def wrapped_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the envelope for each landing file without writing it."""
    envelopes = wrap_responses(Dataset(spark, data_dir).api_responses())
    return envelopes.dropna().select("file_path", col("content").alias("envelope"))


def landing_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audit columns for each loadable landing file."""
    files = loadable_files(Dataset(spark, data_dir).landing_files())
    return files.select(*audit_columns("file_path", Run().instant))


def ingested_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available chart files in one streaming run, without validation or compaction."""
    lake = Lake.scratch(spark)
    files = Dataset(spark, data_dir).landing_files()
    lake.landing.save(files.filter(col("file_path").startswith(f"{CHARTS.name}/")))
    ingest_feed(lake, CHARTS, Run().instant)
    return lake.envelopes(CHARTS).select(
        "source_file_path", "coin_id", array_size("payload.prices").alias("points")
    )


def stored_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver trending rows and read them back by path, as a downstream job would."""
    lake = Lake.scratch(spark)
    TRENDING_COINS.table(lake).append(computed(spark, data_dir, TRENDING_COINS))
    return TRENDING_COINS.table(Lake(spark, lake.root)).read()


def _split_candles_at_cursor(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    bronze = dataset.bronze(OHLC_HISTORY.feed)
    cursor = dataset.cursors()[OHLC_HISTORY.feed]
    processed = filter_through_cursor(bronze, cursor)
    pending = filter_after_cursor(bronze, cursor)
    return OHLC_HISTORY.rows(processed), OHLC_HISTORY.rows(pending)


def unseen_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles loaded after the cursor whose keys are not in earlier loads."""
    processed, pending = _split_candles_at_cursor(Dataset(spark, data_dir))
    return filter_new_keys(pending, processed, OHLC_HISTORY.key)


def merged_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the candle table with insert-only merges of the loads before and after the cursor."""
    table = OHLC_HISTORY.table(Lake.scratch(spark))
    for candles in _split_candles_at_cursor(Dataset(spark, data_dir)):
        insert_new_keys(table, materialize(candles), OHLC_HISTORY.key)
    return table.read()


def replaced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest day's quotes as of the cursor, then overwrite them using all loads."""
    table = Lake.scratch(spark).table("kpi", "latest_quotes")
    processed, pending = split_at_cursor(Dataset(spark, data_dir), MARKET_SNAPSHOT)
    for quotes in (processed, processed.union(pending)):
        table.replace(filter_latest(quotes, "snapshot_date"))
    return table.read()


def stamped_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the same run timestamp to every silver trending row."""
    return TRENDING_COINS.stamped(computed(spark, data_dir, TRENDING_COINS), Run())


def common_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the envelopes of all feeds to a common schema and union them."""
    schema = StructType.fromDDL(f"source_file_path string, {ENVELOPE_FIELDS}")
    return union_by_name(
        conform_to_schema(df, schema)
        for df in Dataset(spark, data_dir).all_bronze().values()
    )


def source_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the bronze `source_file_name` from each landing file's path."""
    files = Dataset(spark, data_dir).landing_files()
    return files.select("file_path", file_name("file_path").alias("source_file_name"))


def reparsed_market_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each market payload is unchanged after a JSON round trip."""
    bronze = Dataset(spark, data_dir).bronze(MARKETS)
    serialized = bronze.withColumns(
        {"text": to_json(struct("payload")), "original": col("payload")}
    )
    parsed = parse_json_documents(
        serialized,
        "text",
        bronze.select("payload").schema,
        keep=["source_file_path", "original"],
    )
    return parsed.select(
        "source_file_path",
        array_size("payload").alias("quotes"),
        col("payload").eqNullSafe(col("original")).alias("is_unchanged"),
    )


def latest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze table's latest load time, which a successful run saves as its cursor."""
    return union_by_name(
        df.agg(
            lit(feed.table).alias("source_table"), F.max(LOADED_AT).alias("latest_load")
        )
        for feed, df in Dataset(spark, data_dir).all_bronze().items()
    )


def cursor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze table's cursor (null if unset) and its count of unprocessed rows."""
    dataset = Dataset(spark, data_dir)
    cursors = dataset.cursors()
    return union_by_name(
        filter_after_cursor(df, cursors[feed]).agg(
            lit(feed.table).alias("source_table"),
            lit(cursors[feed]).cast("timestamp").alias("last_processed_ts"),
            count("*").alias("rows_waiting"),
        )
        for feed, df in dataset.all_bronze().items()
    )
