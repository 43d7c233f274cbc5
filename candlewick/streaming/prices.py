"""Streaming jobs for candles, daily bars and latest quotes.

Each job processes the rows appended to the bronze tables since its last run and returns once it
has caught up. Lateness is unbounded, so streaming state could never be evicted. The output
tables hold the state instead, and each batch reads only the stored rows that overlap its own.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from candlewick.functions.conversions import utc_date
from candlewick.operators.clustering import TableLayout
from candlewick.operators.merge import deduplicate_by_key, union_by_name
from candlewick.plans.flatten import CANDLE_PRICES, LINEAGE_COLUMNS
from candlewick.plans.silver import HOURLY_TIMESERIES, MARKET_SNAPSHOT, OHLC_HISTORY
from candlewick.session import materialize
from candlewick.sources.feeds import CANDLES, CHARTS, MARKETS
from candlewick.sources.lake import Lake
from candlewick.sources.merges import insert_new_keys, read_overlapping_rows, upsert
from candlewick.sources.table import MicroBatch, Table
from candlewick.streaming.drain import LAYER, drain_bronze

QUOTE_COLUMNS = (
    "snapshot_timestamp",
    "name",
    "symbol",
    "current_price_usd",
    "market_cap_usd",
    "price_change_pct_24h",
)


def update_candles(lake: Lake) -> Table:
    """Update the silver candle history without a cursor. Loads must arrive complete and in order."""
    table = lake.table(LAYER, OHLC_HISTORY.name, OHLC_HISTORY.layout)

    def process_batch(envelopes: DataFrame, _: MicroBatch) -> None:
        insert_new_keys(
            table, materialize(OHLC_HISTORY.rows(envelopes)), OHLC_HISTORY.key
        )

    drain_bronze(lake, OHLC_HISTORY.name, [CANDLES], process_batch)
    table.compact()
    return table


def _merge_into(
    table: Table,
    df: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Combine new and stored rows and upsert the result. Duplicates must not affect `combine`."""
    df = combine(df)
    if table.exists():
        df = materialize(df)
        df = combine(union_by_name([df, read_overlapping_rows(table, df)]))
    upsert(table, df, key)


def merged_bars(bars: DataFrame) -> DataFrame:
    """Aggregate partial bars into one OHLC bar per coin and day.

    Timestamp ties resolve to the lowest price for the open and the highest for the close.
    """
    earliest = F.min(struct("first_at", "open_price"))
    latest = F.max(struct("last_at", "close_price"))
    return bars.groupBy("coin_id", "bar_date").agg(
        earliest["first_at"].alias("first_at"),
        latest["last_at"].alias("last_at"),
        earliest["open_price"].alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        latest["close_price"].alias("close_price"),
    )


def update_daily_bars(lake: Lake) -> Table:
    """Upsert daily bars from chart files arriving in any order. Late data updates its day's bar."""
    table = lake.table(LAYER, "daily_bars", TableLayout("coin_id", "bar_date"))

    def process_batch(envelopes: DataFrame, _: MicroBatch) -> None:
        partial_bars = HOURLY_TIMESERIES.kept(envelopes).select(
            "coin_id",
            utc_date("hour_timestamp").alias("bar_date"),
            *(col("hour_timestamp").alias(name) for name in ("first_at", "last_at")),
            *(col("price_usd").alias(name) for name in CANDLE_PRICES),
        )
        _merge_into(table, partial_bars, ["coin_id", "bar_date"], merged_bars)

    drain_bronze(lake, "daily_bars", [CHARTS], process_batch)
    return table


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each coin's latest quote by event time, breaking ties by earliest arrival."""
    return deduplicate_by_key(
        quotes, ["coin_id"], [desc("snapshot_timestamp"), *LINEAGE_COLUMNS]
    )


def update_latest_quotes(lake: Lake) -> Table:
    """Upsert each coin's latest valid quote with its lineage. Older quotes never overwrite it."""
    table = lake.table(LAYER, "latest_quotes", TableLayout("coin_id"))

    def process_batch(envelopes: DataFrame, _: MicroBatch) -> None:
        quotes = MARKET_SNAPSHOT.kept(envelopes).select(
            "coin_id", *QUOTE_COLUMNS, *LINEAGE_COLUMNS
        )
        _merge_into(table, quotes, ["coin_id"], latest_quotes)

    drain_bronze(lake, "latest_quotes", [MARKETS], process_batch)
    return table
