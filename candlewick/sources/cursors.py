"""Incremental load state: each bronze table's cursor (high-water mark) and excluded loads."""

import threading
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, unix_micros

from candlewick.operators.merge import deduplicate_by_key
from candlewick.session import create_local_dataframe
from candlewick.sources.folders import VersionedDocument
from candlewick.sources.table import Table

CURSOR_SCHEMA = "source_table string, last_processed_ts timestamp, updated_at timestamp"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def instant_of(epoch_micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime; collected timestamps would use local time."""
    return (
        None if epoch_micros is None else _EPOCH + timedelta(microseconds=epoch_micros)
    )


def get_cursor_values(
    cursors_df: DataFrame, sources: Sequence[str]
) -> dict[str, datetime | None]:
    """Return the cursor for each of `sources`, or `None` if it has no row in `cursors_df`."""
    filtered_df = cursors_df.filter(col("source_table").isin(list(sources)))
    micros_by_source = dict(
        filtered_df.select("source_table", unix_micros("last_processed_ts")).collect()
    )
    return {source: instant_of(micros_by_source.get(source)) for source in sources}


class CursorStore:
    """Control table that stores one cursor per source."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)
        self._one_writer = threading.Lock()

    def read(self) -> DataFrame:
        """Return all cursors, or an empty DataFrame before the first run."""
        if self.table.exists():
            return self.table.read()
        return create_local_dataframe(self.table.spark, [], CURSOR_SCHEMA)

    def get(self, source: str) -> datetime | None:
        """Return the timestamp of the last processed load of `source`, if any."""
        return get_cursor_values(self.read(), [source])[source]

    def advance(self, source: str, load_ts: datetime | None, now: datetime) -> None:
        """Advance a cursor to `load_ts`. No-op if it is `None`, meaning the run read no data."""
        if load_ts is not None:
            update_df = create_local_dataframe(
                self.table.spark, [(source, load_ts, now)], CURSOR_SCHEMA
            )
            self.advance_all(update_df, now)

    def advance_all(self, updates_df: DataFrame, now: datetime) -> None:
        """Upsert `(source_table, last_processed_ts)` rows. Cursors never move backward."""
        candidates_df = updates_df.filter(
            col("last_processed_ts").isNotNull()
        ).withColumns({"updated_at": lit(now), "is_offer": lit(True)})
        with self._one_writer:
            candidates_df = candidates_df.unionByName(
                self.read().withColumn("is_offer", lit(False))
            )
            order_by = [desc("last_processed_ts"), "is_offer"]
            latest_df = deduplicate_by_key(
                candidates_df.coalesce(1), ["source_table"], order_by
            )
            self.table.replace(latest_df.drop("is_offer"))


class ExcludedLoads:
    """Tracks, per source, the loads that remain in bronze but are excluded from silver."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def get(self, source: str) -> set[datetime]:
        _, iso_timestamps = VersionedDocument(
            self._spark, f"{self._root}/{source}"
        ).latest()
        return set(map(datetime.fromisoformat, iso_timestamps or ()))

    def add(self, source: str, load_timestamps: Iterable[datetime]) -> None:
        document = VersionedDocument(self._spark, f"{self._root}/{source}")
        iso_timestamps = [
            ts.isoformat() for ts in sorted(self.get(source).union(load_timestamps))
        ]
        document.publish(document.latest()[0] + 1, iso_timestamps)
