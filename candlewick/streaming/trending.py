"""Streaming jobs for the trending feed.

Lateness is unbounded, so every event must be retained. To avoid unbounded streaming state,
events are appended to a table, and each batch recomputes only the affected coins and dates.
Results are therefore independent of duplicates, arrival order and batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lag, sequence, to_date, when

from candlewick.operators.asof import asof_join
from candlewick.operators.clustering import TableLayout
from candlewick.operators.merge import union_by_name
from candlewick.operators.quality import passes_rules
from candlewick.operators.slices import Days
from candlewick.plans.flatten import flatten_sightings
from candlewick.plans.silver import MARKET_SNAPSHOT, TRENDING_COINS
from candlewick.session import materialize
from candlewick.sources.feeds import MARKETS, TRENDING
from candlewick.sources.lake import Lake
from candlewick.sources.merges import read_overlapping_rows, upsert
from candlewick.sources.table import MicroBatch, Table
from candlewick.streaming.drain import LAYER, drain_bronze

PERIOD_DAYS = 7
QUOTE_TTL = timedelta(hours=1)


def _explode_date_window(
    events: DataFrame, time_col: str, days_before: int, days_after: int
) -> DataFrame:
    """Explode each distinct coin and event date into one row per date in the surrounding window."""
    dates = events.select("coin_id", to_date(time_col).alias(time_col)).distinct()
    return dates.withColumn(
        time_col,
        explode(sequence(dates[time_col] - days_before, dates[time_col] + days_after)),
    )


def count_appearances_per_period(appearances: DataFrame) -> DataFrame:
    """Compute the distinct file count and best position per coin and sliding window.

    Files are pre-aggregated by date before the dates are exploded into windows. A file with
    several dates is counted once per window, on its first date in that window.
    """
    date = col("trend_run_date")
    file_window = Window.partitionBy("coin_id", "source_file_path").orderBy(date)
    is_first_in_period = col("date_before").isNull() | (
        col("date_before") < col("period_start")
    )
    return (
        appearances.withColumn("date_before", lag(date).over(file_window))
        .groupBy("coin_id", date, "date_before")
        .agg(count("*").alias("files"), F.min("trend_position").alias("position"))
        .withColumn("period_start", explode(sequence(date - (PERIOD_DAYS - 1), date)))
        .groupBy("period_start", "coin_id")
        .agg(
            F.sum(when(is_first_in_period, col("files"))).alias("appearances"),
            F.min("position").alias("best_position"),
        )
    )


def update_trending_counts(lake: Lake) -> Table:
    """Upsert appearance counts per coin and seven-day window. Late files update past windows."""
    date_col = "trend_run_date"
    offset_days = PERIOD_DAYS - 1
    events_table = lake.table(
        LAYER, "trending_appearances", TableLayout("coin_id", date_col)
    )
    counts_table = lake.table(
        LAYER, "trending_counts", TableLayout("coin_id", "period_start")
    )

    def process_batch(envelopes: DataFrame, batch: MicroBatch) -> None:
        by_file = TRENDING_COINS.kept(envelopes).groupBy(
            "coin_id", date_col, "source_file_path"
        )
        new_events = materialize(
            by_file.agg(F.min("trend_position").alias("trend_position"))
        )
        events_table.append(new_events, batch, guide=new_events)
        overlapping = read_overlapping_rows(
            events_table,
            _explode_date_window(new_events, date_col, offset_days, offset_days),
        )
        affected_days = Days.of(
            _explode_date_window(new_events, date_col, offset_days, 0),
            "coin_id",
            date_col,
        )
        updates = affected_days.select(
            count_appearances_per_period(overlapping), "period_start"
        )
        upsert(counts_table, updates, ["period_start", "coin_id"])

    drain_bronze(lake, "trending_counts", [TRENDING], process_batch)
    events_table.compact()
    return counts_table


def join_sightings_to_quotes(sightings: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join `(coin_id, at)` sightings to `(coin_id, at, price_usd)` quotes within the TTL."""
    distinct_sightings = sightings.select(
        "coin_id", col("at").alias("trended_at")
    ).distinct()
    deduped_quotes = quotes.groupBy("coin_id", col("at").alias("quoted_at")).agg(
        F.max("price_usd").alias("price_usd")
    )
    ttl_seconds = int(QUOTE_TTL.total_seconds())
    return asof_join(
        distinct_sightings,
        deduped_quotes,
        "coin_id",
        "trended_at",
        "quoted_at",
        ttl_seconds,
    ).dropna()


def update_trending_matches(lake: Lake) -> Table:
    """Upsert each sighting with its latest quote from the preceding hour, in any arrival order."""
    events_table = lake.table(
        LAYER, "sightings_and_quotes", TableLayout("coin_id", "at")
    )
    matches_table = lake.table(
        LAYER, "trending_matches", TableLayout("coin_id", "trended_at")
    )
    is_quote = col("price_usd").isNotNull()

    def process_batch(
        trending_envelopes: DataFrame, market_envelopes: DataFrame, batch: MicroBatch
    ) -> None:
        sightings = (
            flatten_sightings(trending_envelopes)
            .filter(passes_rules(TRENDING_COINS.rules))
            .select("coin_id", col("trended_at").alias("at"))
        )
        quotes = MARKET_SNAPSHOT.kept(market_envelopes).select(
            "coin_id",
            col("snapshot_timestamp").alias("at"),
            col("current_price_usd").alias("price_usd"),
        )
        new_events = materialize(union_by_name([sightings, quotes]).distinct())
        events_table.append(new_events, batch, guide=new_events)
        # QUOTE_TTL is under a day, so a quote can only match sightings on the same or next date.
        overlapping = read_overlapping_rows(
            events_table, _explode_date_window(new_events, "at", 1, 1)
        )
        affected_days = Days.of(
            _explode_date_window(new_events, "at", 0, 1), "coin_id", "at"
        )
        affected_sightings = affected_days.select(overlapping.filter(~is_quote), "at")
        updates = join_sightings_to_quotes(
            affected_sightings, overlapping.filter(is_quote)
        )
        upsert(matches_table, updates, ["coin_id", "trended_at"])

    drain_bronze(lake, "trending_matches", [TRENDING, MARKETS], process_batch)
    events_table.compact()
    return matches_table
