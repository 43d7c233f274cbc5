"""Parquet tables with atomic commits, so a failed job cannot corrupt them.

Every write goes to a new directory, partitioned by calendar period, and is then committed by
publishing a small JSON manifest of the table's current directories. Nothing is overwritten or
deleted, so readers keep a consistent snapshot while a job runs. Concurrent writers are not supported.
"""

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick.functions.nested import conform_to_schema, widen_type
from candlewick.operators.clustering import FilePlan, TableLayout, StripePlan
from candlewick.session import configure_session
from candlewick.sources.folders import VersionedDocument
from candlewick.sources.parquet import ClusteringGuide, period_folder, write_folder

# A partition is compacted once this many writes have added to it.
COMPACTION_WRITE_THRESHOLD = 8


class MicroBatch(NamedTuple):
    """Identifies a stream's micro-batch, so that a table applies it at most once."""

    stream: str
    number: int


@dataclass
class _WriteEntry:
    """Manifest entry for one write: its directory and the partitions that are still active.

    A `loose` write is not yet clustered or partitioned, and may contain rows from any period.
    """

    folder: str
    schema: dict
    periods: list[int | None]
    loose: bool

    def parts(self) -> list[str]:
        return [period_folder(self.folder, period) for period in self.periods]


@dataclass
class _Manifest:
    version: int
    period: str | None
    schema: dict | None = None
    rows: int = 0
    latest_micros: int | None = None
    writes: list[_WriteEntry] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)

    def take(self, periods: Collection[int | None] | None) -> list[_WriteEntry]:
        """Remove and return each write's partitions that may overlap `periods`; `None` selects all."""
        removed = []
        for write in self.writes:
            selected = [
                p
                for p in write.periods
                if periods is None or write.loose or p in periods
            ]
            removed.append(replace(write, periods=selected))
            write.periods = [p for p in write.periods if p not in selected]
        return removed


class Table:
    """A Parquet table at `path`. Writes are clustered by `layout` regardless of their size."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ):
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")
        self.layout = layout
        self._versions = VersionedDocument(spark, f"{self.path}/versions")

    def exists(self) -> bool:
        return self._contents().version > 0

    def schema(self) -> StructType:
        """Return the current schema, which is empty before the first write."""
        schema = self._contents().schema
        return StructType.fromJson(schema) if schema else StructType()

    def row_count(self) -> int:
        """Return the row count from the manifest, without a scan; 0 before the first write."""
        return self._contents().rows

    def latest_micros(self) -> int | None:
        """Return the latest `layout.time` ever written, in epoch microseconds."""
        return self._contents().latest_micros

    def has_applied(self, batch: MicroBatch | None) -> bool:
        return (
            batch is not None
            and self._contents().batches.get(batch.stream, -1) >= batch.number
        )

    def folders_in_use(self) -> list[str]:
        """List the Parquet directories of the current snapshot. Any others may be expired.

        An unpartitioned table that was last written by `replace` has exactly one.
        """
        return [
            f"{self.path}/{folder}"
            for write in self._contents().writes
            for folder in write.parts()
        ]

    def read(self, times_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result.

        If given, `times_df` must have the layout's time column, and only the partitions that it
        touches are scanned.
        """
        manifest = self._contents()
        if not manifest.version:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._scan(
            manifest.take(self._periods(manifest, times_df)), manifest.schema
        )

    def append_log(self) -> DataFrame:
        """Return a stream that emits each `appended` directory once it has been committed."""
        return self._versions.stream("appended string").dropna()

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read directories reported by `append_log`, even after they have been compacted."""
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            reader.parquet(*paths)
            if paths
            else conform_to_schema(self.spark.range(0), schema)
        )

    def file_plan(self, guide: DataFrame) -> FilePlan:
        """Plan the output files for a write whose rows have not been computed yet."""
        return FilePlan.of(guide, replace(self.layout, period=self._contents().period))

    def stripe_plan(self, guide: DataFrame, stripe_rows: int) -> StripePlan:
        """Plan the output files for a write whose rows will be range-partitioned by subject."""
        layout = replace(self.layout, period=self._contents().period)
        return StripePlan.of(guide, layout, stripe_rows)

    def append(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        guide: ClusteringGuide = None,
        loose: bool = False,
    ) -> int:
        """Append `df` and return the number of rows written. New fields are null in existing rows.

        `loose` defers clustering to the next compaction. For `guide`, see `write_folder`.
        """
        if self.has_applied(batch):
            return 0
        manifest = self._contents()
        current_schema = (
            StructType.fromJson(manifest.schema) if manifest.schema else df.schema
        )
        manifest.schema = widen_type(current_schema, df.schema).jsonValue()
        return self._commit(manifest, df, "appended", batch, guide, loose)

    def replace(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        guide: ClusteringGuide = None,
    ) -> int:
        """Overwrite the table's data and schema with `df`, which may be derived from this table."""
        if self.has_applied(batch):
            return 0
        previous = self._contents()
        manifest = _Manifest(
            previous.version,
            previous.period,
            df.schema.jsonValue(),
            batches=previous.batches,
        )
        return self._commit(manifest, df, "rewritten", batch, guide)

    def rewrite(
        self,
        times_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Overwrite only the partitions `times_df` touches with `transform(self.read(times_df))`."""
        if self.has_applied(batch):
            return
        manifest = self._contents()
        existing_df = self._scan(
            manifest.take(self._periods(manifest, times_df)), manifest.schema
        )
        manifest.rows -= existing_df.count()
        self._commit(manifest, transform(existing_df), "rewritten", batch)

    def compact(self, crowded_writes: int = COMPACTION_WRITE_THRESHOLD) -> int:
        """Cluster any unclustered rows and compact partitions with at least `crowded_writes` writes.

        Returns the number of rows rewritten.
        """
        manifest = self._contents()
        write_counts = Counter(
            p for write in manifest.writes if not write.loose for p in write.periods
        )
        to_compact = manifest.take(
            {p for p, count in write_counts.items() if count >= crowded_writes}
        )
        if not any(write.periods for write in to_compact):
            return 0
        existing_df = self._scan(to_compact, manifest.schema)
        manifest.rows -= existing_df.count()
        return self._commit(manifest, existing_df, "rewritten", guide=existing_df)

    def _contents(self) -> _Manifest:
        version, document = self._versions.latest()
        if document is None:
            return _Manifest(version, self.layout.period)
        manifest = _Manifest(**document["table"])
        return replace(
            manifest, writes=[_WriteEntry(**write) for write in manifest.writes]
        )

    def _periods(
        self, manifest: _Manifest, times_df: DataFrame | None
    ) -> set[int] | None:
        if times_df is None or not (self.layout.time and manifest.period):
            return None
        period_start = replace(self.layout, period=manifest.period).period_start()
        return {row[0] for row in times_df.select(period_start).distinct().collect()}

    def _commit(
        self,
        manifest: _Manifest,
        df: DataFrame,
        write_type: str,
        batch: MicroBatch | None = None,
        guide: ClusteringGuide = None,
        loose: bool = False,
    ) -> int:
        """Write `df`, record the write in `manifest` and publish it as the next version."""
        # With schema drift, the subject column may not exist yet.
        subject_col = self.layout.subject if self.layout.subject in df.columns else None
        layout = replace(self.layout, subject=subject_col, period=manifest.period)
        folder = f"{write_type}/{uuid.uuid4().hex}"
        row_count, latest_micros, periods = write_folder(
            df, f"{self.path}/{folder}", layout, guide, loose
        )
        manifest.version += 1
        manifest.rows += row_count
        manifest.latest_micros = max(
            {latest_micros, manifest.latest_micros} - {None}, default=None
        )
        manifest.writes = [write for write in manifest.writes if write.periods]
        if row_count or not manifest.writes:
            manifest.writes.append(
                _WriteEntry(folder, df.schema.jsonValue(), periods, loose)
            )
        if batch is not None:
            manifest.batches[batch.stream] = batch.number
        appended_folder = folder if write_type == "appended" else None
        self._versions.publish(
            manifest.version, {"appended": appended_folder, "table": asdict(manifest)}
        )
        return row_count

    def _scan(self, writes: list[_WriteEntry], schema: dict) -> DataFrame:
        target_schema = StructType.fromJson(schema)
        folders_by_schema = defaultdict(list)
        for write in writes:
            folders_by_schema[
                StructType.fromJson(write.schema).toNullable()
            ] += write.parts()
        scans = [
            conform_to_schema(self.read_folders(folders, file_schema), target_schema)
            for file_schema, folders in folders_by_schema.items()
            if folders
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else conform_to_schema(self.spark.range(0), target_schema)
        )
