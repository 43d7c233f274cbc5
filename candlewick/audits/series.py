"""Audits of candles and chart readings: restatements, gaps and cross-feed reconciliation."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    count_if,
    get,
    greatest,
    lag,
    least,
    posexplode,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from candlewick.functions.conversions import (
    SECONDS_PER_HOUR,
    as_double,
    epoch_hour,
    instant_from_text,
)
from candlewick.functions.measures import percent_change
from candlewick.operators.asof import asof_join
from candlewick.operators.series import apply_series_window
from candlewick.plans.flatten import (
    CANDLE_PRICES,
    CHART_LISTS,
    LINEAGE_COLUMNS,
    fetch_timestamp,
)
from candlewick.plans.silver import OHLC_HISTORY
from candlewick.sources.feeds import LOADED_AT

MAX_CANDLE_INTERVAL_SECONDS = 4 * SECONDS_PER_HOUR
MAX_PRICE_AGE_SECONDS = 2 * SECONDS_PER_HOUR
STALE_THRESHOLD_SECONDS = SECONDS_PER_HOUR
# Tolerance multipliers applied to a candle's low and high when checking chart prices.
LOW_MARGIN, HIGH_MARGIN = 0.99, 1.01


def find_restated_candles(bronze_df: DataFrame) -> DataFrame:
    """Find candles redelivered with different prices, which an insert-only table would ignore."""
    delivery = struct(*LINEAGE_COLUMNS, "close_price")
    versions_df = (
        OHLC_HISTORY.kept(bronze_df)
        .groupBy(*OHLC_HISTORY.key, *CANDLE_PRICES)
        .agg(
            count("*").alias("deliveries"),
            F.min(delivery).alias("first"),
            F.max(delivery).alias("last"),
        )
    )
    first_delivery = F.min("first")
    last_delivery = F.max("last")
    return (
        versions_df.groupBy(*OHLC_HISTORY.key)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("versions"),
            first_delivery["close_price"].alias("first_close"),
            last_delivery["close_price"].alias("last_close"),
            first_delivery[LOADED_AT].alias("first_loaded_at"),
            last_delivery[LOADED_AT].alias("last_loaded_at"),
        )
        .filter(col("versions") > 1)
    )


def find_misaligned_charts(bronze_df: DataFrame) -> DataFrame:
    """Find chart files whose three arrays differ in length, or in timestamp at the same index."""
    array_cols = [col("payload")[name].alias(name) for name in CHART_LISTS]
    length_cols = ("price_points", "cap_points", "volume_points")

    def has_timestamp_mismatch(points: Column) -> Column:
        epochs = [as_double(get(points[name], 0)) for name in CHART_LISTS]
        return least(*epochs) != greatest(*epochs)

    zipped_points = F.slice(arrays_zip(*CHART_LISTS), 1, col("aligned_points"))
    return (
        bronze_df.select("source_file_path", LOADED_AT, "coin_id", *array_cols)
        .withColumns(
            {
                name: zeroifnull(array_size(c))
                for name, c in zip(length_cols, CHART_LISTS)
            }
        )
        .withColumn("aligned_points", least(*length_cols))
        .withColumn(
            "mismatched_points",
            zeroifnull(array_size(F.filter(zipped_points, has_timestamp_mismatch))),
        )
        .drop(*CHART_LISTS)
        .filter(
            (greatest(*length_cols) > col("aligned_points"))
            | (col("mismatched_points") > 0)
        )
        .distinct()
    )


def find_stale_quotes(bronze_df: DataFrame) -> DataFrame:
    """Find coins whose quotes were already stale at fetch time.

    A quote is stored under its own date, so a stale one leaves the fetch date without a row.
    Reloaded files are counted once.
    """
    fetched_at = fetch_timestamp().alias("fetched_at")
    quoted_at = instant_from_text(col("quote.last_updated"))
    is_stale = col("age") > STALE_THRESHOLD_SECONDS
    exploded_quotes = posexplode("payload").alias("place", "quote")
    return (
        bronze_df.select("source_file_path", fetched_at, exploded_quotes)
        .select(
            "source_file_path",
            "place",
            col("quote.id").alias("coin_id"),
            "fetched_at",
            (unix_seconds("fetched_at") - unix_seconds(quoted_at)).alias("age"),
        )
        .dropna()
        .distinct()
        .groupBy("coin_id")
        .agg(
            count("*").alias("quotes"),
            count_if(is_stale).alias("stale_quotes"),
            F.max("age").alias("oldest_seconds"),
            F.max(when(is_stale, col("fetched_at"))).alias("last_stale_at"),
        )
        .filter(col("stale_quotes") > 0)
    )


def find_hourly_gaps(readings_df: DataFrame) -> DataFrame:
    """Find ranges of consecutive clock hours with no reading within each coin's history."""
    hour = epoch_hour("hour_timestamp")
    first_missing = col("first_missing")

    def add_lag_columns(chunk_df: DataFrame, window: WindowSpec) -> DataFrame:
        return chunk_df.select(
            "*",
            (lag(hour).over(window) + 1).alias("first_missing"),
            lag("price_usd").over(window).alias("price_before"),
        )

    return (
        apply_series_window(
            readings_df, "coin_id", "hour_timestamp", add_lag_columns, behind=1
        )
        .filter(hour > first_missing)
        .select(
            "coin_id",
            timestamp_seconds(first_missing * SECONDS_PER_HOUR).alias("gap_start"),
            timestamp_seconds(hour * SECONDS_PER_HOUR).alias("gap_end"),
            (hour - first_missing).alias("missing_hours"),
            "price_before",
            col("price_usd").alias("price_after"),
        )
    )


def with_covering_candle(readings_df: DataFrame, candles_df: DataFrame) -> DataFrame:
    """Add the end time, low and high of the candle that covers each reading, if any."""
    price_ranges_df = candles_df.select(
        "coin_id", "ohlc_timestamp", "low_price", "high_price"
    )
    return asof_join(
        readings_df,
        price_ranges_df,
        "coin_id",
        "hour_timestamp",
        "ohlc_timestamp",
        tolerance_seconds=MAX_CANDLE_INTERVAL_SECONDS - 1,
        forward=True,
    )


def reconcile_prices_with_candles(
    readings_df: DataFrame, candles_df: DataFrame
) -> DataFrame:
    """Summarize the chart prices covered by each candle and count those outside its range."""
    price = col("price_usd")
    is_out_of_range = (price < col("low_price") * LOW_MARGIN) | (
        price > col("high_price") * HIGH_MARGIN
    )
    return (
        with_covering_candle(
            readings_df.select("coin_id", "hour_timestamp", price), candles_df
        )
        .filter(col("ohlc_timestamp").isNotNull())
        .groupBy("coin_id", "ohlc_timestamp", "low_price", "high_price")
        .agg(
            count("*").alias("points"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            count_if(is_out_of_range).alias("points_outside"),
        )
    )


def reconcile_snapshots_with_chart(
    snapshot_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """As-of join each daily quote to the latest chart price and add their percent difference."""
    quotes_df = snapshot_df.select(
        "coin_id", "snapshot_date", "snapshot_timestamp", "current_price_usd"
    )
    chart_df = readings_df.select(
        "coin_id",
        col("hour_timestamp").alias("chart_timestamp"),
        col("price_usd").alias("chart_price_usd"),
    )
    joined_df = asof_join(
        quotes_df,
        chart_df,
        "coin_id",
        "snapshot_timestamp",
        "chart_timestamp",
        MAX_PRICE_AGE_SECONDS,
    )
    difference_pct = percent_change(col("current_price_usd"), col("chart_price_usd"))
    return joined_df.withColumn("difference_pct", difference_pct)
