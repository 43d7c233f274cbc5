"""Streaming jobs that detect volume spikes and fetch outages in the chart feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from candlewick.functions.conversions import utc_date
from candlewick.operators.clustering import TableLayout
from candlewick.operators.merge import (
    deduplicate_by_key,
    union_by_name,
    filter_new_keys,
)
from candlewick.operators.ranking import top_n_per_group
from candlewick.operators.slices import get_prior_load_watermarks
from candlewick.plans.flatten import LINEAGE_COLUMNS, fetch_timestamp
from candlewick.plans.kpi import SPIKE_HISTORY_ROWS, with_volume_spikes
from candlewick.plans.silver import HOURLY_TIMESERIES
from candlewick.session import materialize
from candlewick.sources.feeds import CHARTS, LOADED_AT
from candlewick.sources.lake import Lake
from candlewick.sources.merges import read_overlapping_rows
from candlewick.sources.table import COMPACTION_WRITE_THRESHOLD, MicroBatch, Table
from candlewick.streaming.drain import LAYER, drain_bronze

SESSION_GAP = timedelta(hours=36)
READING_COLUMNS = ("coin_id", "hour_timestamp", "volume_usd")


def filter_in_order_readings(
    envelopes: DataFrame, history: list[DataFrame]
) -> DataFrame:
    """Return deduplicated readings newer than their coin's watermark from earlier loads."""
    readings = HOURLY_TIMESERIES.kept(envelopes).select(
        *READING_COLUMNS, *LINEAGE_COLUMNS
    )
    watermarks = get_prior_load_watermarks(
        union_by_name([readings, *history]), "coin_id", "hour_timestamp"
    )
    in_order = readings.join(watermarks, ["coin_id", LOADED_AT]).filter(
        col("reached").isNull() | (col("hour_timestamp") > col("reached"))
    )
    return deduplicate_by_key(in_order, HOURLY_TIMESERIES.key, LINEAGE_COLUMNS).select(
        *READING_COLUMNS, LOADED_AT
    )


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    newest_first = [desc("hour_timestamp")]
    latest = top_n_per_group(
        readings, ["coin_id"], newest_first, SPIKE_HISTORY_ROWS, "age"
    )
    return latest.select(*READING_COLUMNS)


def update_spike_alerts(lake: Lake) -> Table:
    """Append an alert for each new volume spike. Loads must arrive complete and in order.

    Late readings are dropped, so alerts are never retracted. The only state is a table of each
    coin's latest readings, which a batch reads and appends to for its own coins only. Unlike
    keyed streaming state, this lets a hot key be processed across many tasks. The state is
    written after the alerts, so a retried batch sees it unchanged.
    """
    alerts_table = lake.table(
        LAYER, "spike_alerts", TableLayout("coin_id", "hour_timestamp")
    )
    state_table = lake.table(LAYER, "spike_history", TableLayout("coin_id"))
    is_new = col(LOADED_AT).isNotNull()

    def process_batch(envelopes: DataFrame, batch: MicroBatch) -> None:
        if state_table.has_applied(batch):
            return
        history = (
            [_get_latest_readings(read_overlapping_rows(state_table, envelopes))]
            if state_table.exists()
            else []
        )
        readings = materialize(
            union_by_name([filter_in_order_readings(envelopes, history), *history])
        )
        spikes = with_volume_spikes(readings).filter(col("is_volume_spike") & is_new)
        alerts_table.append(
            spikes.select(
                "coin_id", "hour_timestamp", LOADED_AT, "volume_usd", "avg_volume_7d"
            ),
            batch,
        )
        state_table.append(_get_latest_readings(readings.filter(is_new)), batch)

    drain_bronze(lake, "spike_alerts", [CHARTS], process_batch)
    if len(state_table.folders_in_use()) >= COMPACTION_WRITE_THRESHOLD:
        state_table.replace(_get_latest_readings(state_table.read()))
    alerts_table.compact()
    return alerts_table


def build_daily_sessions(fetches: DataFrame) -> DataFrame:
    """Aggregate fetches into one session per coin and day, as a day is within `SESSION_GAP`."""
    return (
        fetches.groupBy("coin_id", utc_date("fetched_at").alias("date"))
        .agg(
            F.min("fetched_at").alias("first_fetch_at"),
            F.max("fetched_at").alias("last_fetch_at"),
            count("*").alias("fetches"),
        )
        .drop("date")
    )


def joined_stretches(sessions: DataFrame) -> DataFrame:
    """Merge a coin's sessions that are at most `SESSION_GAP` apart. Expects only a few per day."""
    coin_window = Window.partitionBy("coin_id").orderBy("first_fetch_at")
    previous_end = F.max("last_fetch_at").over(
        coin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("opens", col("first_fetch_at") - previous_end > SESSION_GAP)
        .withColumn("session", count_if("opens").over(coin_window))
        .groupBy("coin_id", "session")
        .agg(
            F.min("first_fetch_at").alias("first_fetch_at"),
            F.max("last_fetch_at").alias("last_fetch_at"),
            F.sum("fetches").alias("fetches"),
        )
        .drop("session")
    )


def update_fetch_sessions(lake: Lake) -> Table:
    """Sessionize each coin's chart fetches, so that gaps between sessions reveal outages.

    A batch's new fetches are merged into their coins' stored sessions; a late fetch can bridge
    two sessions. Fetches are recorded last, so a retried batch still treats them as new.
    """
    fetches_table = lake.table(LAYER, "fetches", TableLayout("coin_id", "fetched_at"))
    sessions_table = lake.table(LAYER, "fetch_sessions", TableLayout("coin_id"))

    def process_batch(envelopes: DataFrame, batch: MicroBatch) -> None:
        fetches = envelopes.select("coin_id", fetch_timestamp().alias("fetched_at"))
        fetches = fetches.dropna().distinct()
        if fetches_table.exists():
            fetches = filter_new_keys(
                fetches, read_overlapping_rows(fetches_table, fetches), fetches.columns
            )
        fetches = materialize(fetches)
        if sessions_table.exists():
            affected = read_overlapping_rows(sessions_table, fetches)
            updated = joined_stretches(
                union_by_name([affected, build_daily_sessions(fetches)])
            )
            unchanged = filter_new_keys(
                sessions_table.read(), fetches.select("coin_id").distinct(), ["coin_id"]
            )
            sessions_table.replace(union_by_name([unchanged, updated]), batch)
        else:
            sessions_table.replace(
                joined_stretches(build_daily_sessions(fetches)), batch
            )
        fetches_table.append(fetches, batch, guide=fetches)

    drain_bronze(lake, "fetch_sessions", [CHARTS], process_batch)
    fetches_table.compact()
    return sessions_table
