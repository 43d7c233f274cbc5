"""Readers for the raw input tables used by queries."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import configure_session, run_in_parallel
from candlewick.sources.cursors import get_cursor_values
from candlewick.sources.feeds import FEEDS, Feed
from candlewick.sources.folders import Location
from candlewick.sources.lake import Lake

# Spark's default minimum split size for file scans. JSON text compresses very well and is slow to
# parse, so a much smaller partition is enough to keep a core busy.
SCAN_TASK_BYTES = 4 * 2**20
PARSE_TASK_BYTES = 2**18


class Dataset:
    """Read-only access to the data in `folder`.

    The folder is either a lake root or an export with one `NAME.parquet` per raw table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder.rstrip("/")
        is_lake = Location(spark, f"{self.folder}/bronze").exists()
        self.lake = Lake(spark, folder) if is_lake else None

    def bronze(self, feed: Feed) -> DataFrame:
        return self.lake.envelopes(feed) if self.lake else self._exported(feed.table)

    def all_bronze(self) -> dict[Feed, DataFrame]:
        return dict(zip(FEEDS, run_in_parallel(self.spark, self.bronze, FEEDS)))

    def landing_files(self) -> DataFrame:
        if self.lake:
            return self.lake.landing.read_everything()
        return self._exported_texts("landing_files")

    def api_responses(self) -> DataFrame:
        return self._exported_texts("api_responses")

    def cursor_table(self) -> DataFrame:
        return (
            self.lake.cursors.read()
            if self.lake
            else self._exported("bronze_watermarks")
        )

    def cursors(self) -> dict[Feed, datetime | None]:
        cursors_by_table = get_cursor_values(
            self.cursor_table(), [feed.table for feed in FEEDS]
        )
        return {feed: cursors_by_table[feed.table] for feed in FEEDS}

    def _exported(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    def _exported_texts(self, table_name: str) -> DataFrame:
        """Read an exported table, repartitioning it if its scan would leave cores idle."""
        df = self._exported(table_name)
        size_bytes = Location(self.spark, f"{self.folder}/{table_name}.parquet").size()
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism, size_bytes // PARSE_TASK_BYTES
        )
        return (
            df.repartition(num_partitions)
            if num_partitions >= 2 * math.ceil(size_bytes / SCAN_TASK_BYTES)
            else df
        )
