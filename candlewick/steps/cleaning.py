"""Bronze-to-silver cleaning steps: flattening, casting, validation and deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, get, lit, when, zeroifnull

from candlewick.operators.merge import union_by_name
from candlewick.operators.quality import passes_rules
from candlewick.plans.flatten import (
    CANDLE_PRICES,
    LINEAGE_COLUMNS,
    flatten_chart_points,
    quote_field,
)
from candlewick.plans.silver import (
    GLOBAL_STATS,
    HOURLY_TIMESERIES,
    MARKET_SNAPSHOT,
    OHLC_HISTORY,
    SILVER_TABLES,
    TRENDING_COINS,
    SilverTable,
)
from candlewick.sources.dataset import Dataset


def _load_candidates(
    spark: SparkSession, data_dir: str, table: SilverTable
) -> DataFrame:
    return table.flatten(Dataset(spark, data_dir).bronze(table.feed))


def _load_cast_results(
    spark: SparkSession,
    data_dir: str,
    table: SilverTable,
    raw: dict[str, Column],
    *results: str,
) -> DataFrame:
    """Return each candidate row's lineage columns, `raw` source values and cast `results`."""
    raw_cols = {
        f"raw_{name}": column.alias(f"raw_{name}") for name, column in raw.items()
    }
    flattened_df = table.flatten(
        Dataset(spark, data_dir).bronze(table.feed), *raw_cols.values()
    )
    return flattened_df.select(*LINEAGE_COLUMNS, *raw_cols, *results)


def _quote_fields(*names: str) -> dict[str, Column]:
    return {name: quote_field(name) for name in names}


def _load_valid_rows(
    spark: SparkSession, data_dir: str, table: SilverTable
) -> DataFrame:
    return table.kept(Dataset(spark, data_dir).bronze(table.feed))


def unpacked_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per market quote, typed but not yet validated."""
    return _load_candidates(spark, data_dir, MARKET_SNAPSHOT)


def unpacked_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ingested candle, typed but not yet validated."""
    return _load_candidates(spark, data_dir, OHLC_HISTORY)


def unpacked_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per price, market cap or volume point, before the three arrays are zipped."""
    return flatten_chart_points(Dataset(spark, data_dir).bronze(HOURLY_TIMESERIES.feed))


def paired_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, market cap and volume zipped by array position within each file."""
    return _load_candidates(spark, data_dir, HOURLY_TIMESERIES)


def unpacked_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trending entry, typed but not yet validated."""
    return _load_candidates(spark, data_dir, TRENDING_COINS)


def unpacked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per global stats record, typed but not yet validated."""
    return _load_candidates(spark, data_dir, GLOBAL_STATS)


def ticker_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's symbol, normalized to uppercase."""
    raw = _quote_fields("symbol")
    return _load_cast_results(
        spark, data_dir, MARKET_SNAPSHOT, raw, "coin_id", "symbol"
    )


def quote_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's raw timestamp strings and their parsed values; null if unparseable."""
    time_cols = ("snapshot_timestamp", "snapshot_date", "ath_date")
    raw = _quote_fields("last_updated", "ath_date")
    return _load_cast_results(spark, data_dir, MARKET_SNAPSHOT, raw, *time_cols)


def candle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and date parsed from each candle's epoch milliseconds."""
    raw = {"epoch_ms": get("element", 0)}
    return _load_cast_results(
        spark, data_dir, OHLC_HISTORY, raw, "ohlc_timestamp", "ohlc_date"
    )


def totals_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and date parsed from each global stats record's epoch seconds."""
    raw = {"updated_at": col("payload.data.updated_at")}
    return _load_cast_results(
        spark, data_dir, GLOBAL_STATS, raw, "stats_timestamp", "stats_date"
    )


def quote_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's market cap and rank cast to integers; null on overflow."""
    raw = _quote_fields("market_cap", "market_cap_rank")
    return _load_cast_results(
        spark, data_dir, MARKET_SNAPSHOT, raw, "market_cap_usd", "market_cap_rank"
    )


def quote_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's volume, defaulting to 0 if it is missing or unparseable."""
    raw = _quote_fields("total_volume")
    return _load_cast_results(
        spark, data_dir, MARKET_SNAPSHOT, raw, "total_volume_24h_usd"
    )


def candle_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OHLC prices extracted from each candle's array; null if the array is too short."""
    raw = {name: get("element", index) for index, name in enumerate(CANDLE_PRICES, 1)}
    raw["length"] = array_size("element")
    return _load_cast_results(spark, data_dir, OHLC_HISTORY, raw, *CANDLE_PRICES)


def trending_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD price and 24-hour change extracted from each trending entry's nested fields."""
    item_data = col("element.item.data")
    raw = {
        "price": item_data["price"],
        "change": item_data["price_change_percentage_24h"]["usd"],
    }
    result_cols = ("coin_price", "price_change_24h_percent")
    return _load_cast_results(spark, data_dir, TRENDING_COINS, raw, *result_cols)


def trending_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trending entry's rank, derived from its score rather than its array position."""
    raw = {"score": col("element.item.score")}
    return _load_cast_results(
        spark, data_dir, TRENDING_COINS, raw, "coin_id", "trend_position"
    )


def valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes that pass the quality rules, before deduplication."""
    return _load_valid_rows(spark, data_dir, MARKET_SNAPSHOT)


def valid_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles that pass the quality rules, before deduplication."""
    return _load_valid_rows(spark, data_dir, OHLC_HISTORY)


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart readings that pass the quality rules, before deduplication."""
    return _load_valid_rows(spark, data_dir, HOURLY_TIMESERIES)


def valid_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trending entries that pass the quality rules, before deduplication."""
    return _load_valid_rows(spark, data_dir, TRENDING_COINS)


def valid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global stats records that pass the quality rules, before deduplication."""
    return _load_valid_rows(spark, data_dir, GLOBAL_STATS)


def winning_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage (load, file and array position) of the quote retained per coin and day."""
    deduplicated_df = MARKET_SNAPSHOT.winners(
        Dataset(spark, data_dir).bronze(MARKET_SNAPSHOT.feed)
    )
    return deduplicated_df.select(*MARKET_SNAPSHOT.key, *LINEAGE_COLUMNS)


def row_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's row counts after flattening, quality filtering and deduplication."""

    def count_rows_by_stage(table: SilverTable) -> DataFrame:
        is_valid = col("is_kept")
        key_counts_df = (
            _load_candidates(spark, data_dir, table)
            .groupBy(*table.key, passes_rules(table.rules).alias("is_kept"))
            .count()
        )
        return key_counts_df.agg(
            lit(table.feed.table).alias("source_table"),
            zeroifnull(F.sum("count")).alias("rows_from_bronze"),
            zeroifnull(F.sum(when(is_valid, col("count")))).alias(
                "rows_after_quality_filter"
            ),
            count_if(is_valid).alias("rows_after_dedup"),
        )

    return union_by_name(map(count_rows_by_stage, SILVER_TABLES))
