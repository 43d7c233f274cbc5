"""Flatten bronze envelopes into typed candidate rows.

Every array element becomes a candidate, even if malformed, so that the quality rules can count
it. Candidates carry the `LINEAGE_COLUMNS`, which also define their order of precedence. Callers
may pass additional `raw` columns, which can reference the envelope's `element` before any cast.

The column lists are cached: each takes hundreds of calls into the JVM to build, and every job
and micro-batch needs them.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    create_map,
    explode,
    get,
    least,
    lit,
    posexplode,
    try_add,
    upper,
    zeroifnull,
)

from candlewick.functions.conversions import (
    as_bigint,
    as_double,
    as_int,
    instant_from_millis,
    epoch_seconds_to_timestamp,
    instant_from_text,
    utc_date,
)
from candlewick.sources.feeds import LOADED_AT, MARKETS

LINEAGE_COLUMNS = (LOADED_AT, "source_file_path", "position")
CANDLE_PRICES = ("open_price", "high_price", "low_price", "close_price")
CHART_LISTS = ("prices", "market_caps", "total_volumes")


def _explode_items(
    bronze: DataFrame, array_col: Column | str, *envelope_cols: Column | str
) -> DataFrame:
    return bronze.select(
        LOADED_AT,
        "source_file_path",
        *envelope_cols,
        posexplode(array_col).alias("position", "element"),
    )


def fetch_timestamp() -> Column:
    """Return the time at which the collector fetched an envelope; null if it cannot be parsed."""
    return instant_from_text(col("ingestion_timestamp"))


@cache
def _quote_field_lists() -> dict[str, Column]:
    field_names = MARKETS.declared_schema()["payload"].dataType.elementType.names
    return {f"{name}_list": col("payload")[name] for name in field_names}


def quote_field(name: str) -> Column:
    """Return the raw value of a field of the current market list element."""
    return get(f"{name}_list", "position")


@cache
def _quote_columns() -> tuple[Column, ...]:
    field = quote_field
    quoted_at = instant_from_text(field("last_updated"))
    return (
        field("id").alias("coin_id"),
        upper(field("symbol")).alias("symbol"),
        field("name").alias("name"),
        utc_date(quoted_at).alias("snapshot_date"),
        quoted_at.alias("snapshot_timestamp"),
        as_double(field("current_price")).alias("current_price_usd"),
        as_bigint(field("market_cap")).alias("market_cap_usd"),
        as_int(field("market_cap_rank")).alias("market_cap_rank"),
        zeroifnull(as_bigint(field("total_volume"))).alias("total_volume_24h_usd"),
        as_double(field("high_24h")).alias("high_24h_usd"),
        as_double(field("low_24h")).alias("low_24h_usd"),
        as_double(field("price_change_24h")).alias("price_change_24h_usd"),
        as_double(field("price_change_percentage_24h")).alias("price_change_pct_24h"),
        as_double(field("circulating_supply")).alias("circulating_supply"),
        as_double(field("total_supply")).alias("total_supply"),
        as_double(field("ath")).alias("ath_usd"),
        utc_date(instant_from_text(field("ath_date"))).alias("ath_date"),
    )


def flatten_markets(bronze: DataFrame, *raw: Column) -> DataFrame:
    """Return one quote per market list element, dated by the quote's own timestamp.

    Spark reads every field of an exploded struct. To allow column pruning, the list is split into
    one array per field and these are indexed by position, so a query reads only the fields it
    uses. Indexing copies nothing as long as whole-stage code generation is enabled.
    """
    field_arrays = _quote_field_lists()
    quotes_df = _explode_items(
        bronze.withColumns(field_arrays), "id_list", "pipeline_run_id", *field_arrays
    )
    return quotes_df.select(
        *_quote_columns(), "pipeline_run_id", *LINEAGE_COLUMNS, *raw
    )


@cache
def _candle_columns() -> tuple[Column, ...]:
    closed_at = instant_from_millis(get("element", 0))
    prices = [
        as_double(get("element", i)).alias(name)
        for i, name in enumerate(CANDLE_PRICES, 1)
    ]
    return (
        closed_at.alias("ohlc_timestamp"),
        utc_date(closed_at).alias("ohlc_date"),
        *prices,
    )


def flatten_candles(bronze: DataFrame, *raw: Column) -> DataFrame:
    """Return one candle per `[epoch_ms, open, high, low, close]` element."""
    candles_df = _explode_items(bronze, "payload", "coin_id", "pipeline_run_id")
    return candles_df.select(
        "coin_id", *_candle_columns(), "pipeline_run_id", *LINEAGE_COLUMNS, *raw
    )


@cache
def _reading_columns() -> tuple[Column, ...]:
    price, market_cap, volume = (col("element")[name] for name in CHART_LISTS)
    return (
        instant_from_millis(get(price, 0)).alias("hour_timestamp"),
        as_double(get(price, 1)).alias("price_usd"),
        as_bigint(get(market_cap, 1)).alias("market_cap_usd"),
        as_bigint(get(volume, 1)).alias("volume_usd"),
    )


def flatten_chart(bronze: DataFrame) -> DataFrame:
    """Return one reading per index present in all of a file's price, market cap and volume arrays.

    The arrays are zipped within each envelope, which avoids a shuffle and cannot mix the price
    from one file with the volume from another. The timestamp comes from the price array.
    """
    array_cols = [f"payload.{name}" for name in CHART_LISTS]
    sized_df = bronze.withColumn("shortest", least(*map(array_size, array_cols)))
    return (
        _explode_items(sized_df, arrays_zip(*array_cols), "coin_id", "shortest")
        .filter(col("position") < col("shortest"))
        .select("coin_id", *_reading_columns(), *LINEAGE_COLUMNS)
    )


def flatten_chart_points(bronze: DataFrame) -> DataFrame:
    """Return one row per point of each chart array, with its own timestamp and without zipping."""
    series_map = create_map(
        *[part for name in CHART_LISTS for part in (lit(name), col("payload")[name])]
    )
    series_df = bronze.select("*", explode(series_map).alias("series", "points"))
    return _explode_items(series_df, "points", "coin_id", "series").select(
        "coin_id",
        "series",
        instant_from_millis(get("element", 0)).alias("point_timestamp"),
        as_double(get("element", 1)).alias("value"),
        *LINEAGE_COLUMNS,
    )


@cache
def _trending_columns() -> tuple[Column, ...]:
    item = col("element.item")
    price_change = item["data"]["price_change_percentage_24h"]["usd"]
    return (
        utc_date("trended_at").alias("trend_run_date"),
        try_add(as_int(item["score"]), lit(1)).alias("trend_position"),
        item["id"].alias("coin_id"),
        item["name"].alias("coin_name"),
        upper(item["symbol"]).alias("coin_symbol"),
        as_int(item["market_cap_rank"]).alias("market_cap_rank"),
        as_double(item["data"]["price"]).alias("coin_price"),
        as_double(price_change).alias("price_change_24h_percent"),
    )


def flatten_sightings(bronze: DataFrame, *raw: Column) -> DataFrame:
    """Return one row per trending list entry, with the list's fetch timestamp as `trended_at`."""
    timestamped_df = bronze.withColumn("trended_at", fetch_timestamp())
    entries_df = _explode_items(
        timestamped_df, "payload.coins", "pipeline_run_id", "trended_at"
    )
    return entries_df.select(
        "trended_at", *_trending_columns(), "pipeline_run_id", *LINEAGE_COLUMNS, *raw
    )


def flatten_trending(bronze: DataFrame, *raw: Column) -> DataFrame:
    """Return one row per trending list entry. `trend_position` is score + 1, not the index."""
    return flatten_sightings(bronze, *raw).drop("trended_at")


@cache
def _global_stats_columns() -> tuple[Column, ...]:
    data = col("payload.data")
    updated_at = epoch_seconds_to_timestamp(data["updated_at"])
    return (
        utc_date(updated_at).alias("stats_date"),
        updated_at.alias("stats_timestamp"),
        as_double(data["total_market_cap"]["usd"]).alias("total_market_cap_usd"),
        as_double(data["total_volume"]["usd"]).alias("total_volume_24h_usd"),
        as_double(data["market_cap_percentage"]["btc"]).alias("btc_dominance_pct"),
        as_double(data["market_cap_percentage"]["eth"]).alias("eth_dominance_pct"),
        as_int(data["active_cryptocurrencies"]).alias("active_cryptos"),
        as_double(data["market_cap_change_percentage_24h_usd"]).alias(
            "market_cap_change_pct_24h"
        ),
    )


def flatten_global(bronze: DataFrame, *raw: Column) -> DataFrame:
    """Return one row of global stats per envelope. Currency objects may be structs or maps."""
    stats_df = bronze.withColumn("position", lit(0))
    return stats_df.select(
        *_global_stats_columns(), "pipeline_run_id", *LINEAGE_COLUMNS, *raw
    )
