"""Read and write a directory tree of single-document JSON files as `(file_path, content)` rows."""

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    substr,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from candlewick.session import configure_session, create_local_dataframe, settings_held
from candlewick.sources.file_tasks import (
    NAME_PART_SEPARATOR,
    list_overlooked,
    save_files,
)
from candlewick.sources.folders import Location

# The listing is repartitioned at the feed, coin, year, month and day levels, so that a coin with
# very many files does not cause task skew. Deeper levels are walked recursively.
LISTING_LEVELS = 5
# A large backlog is loaded in batches of this many files, so a failure reprocesses only one batch.
MAX_FILES_PER_BATCH = 500_000
# Estimated cost of opening a file when packing files into partitions. Spark's default is 4 MB.
OPEN_COST_BYTES = 2**16
LISTING_TASKS_PER_CORE = 4


class LandingZone:
    """The raw files under `root`, addressed by relative path."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = configure_session(spark)
        self.root = root.rstrip("/")
        self._streams: dict[str, DataFrame] = {}

    def saving(self, files_df: DataFrame) -> DataFrame:
        """Return `files_df` without `content`, lazily writing a file per row with a non-null path.

        Tasks write the files directly, because Spark's writers cannot control file names.
        """
        write_files = partial(save_files, self._ensure(self.root))
        return files_df.mapInArrow(write_files, files_df.drop("content").schema)

    def save(self, files_df: DataFrame) -> int:
        """Write `(file_path, content)` rows as files and return the row count."""
        return self.saving(files_df.select("file_path", "content")).count()

    def read(self) -> DataFrame:
        """Read all non-empty `.json` files."""
        return self._json_files(self._spark.read, self.root)

    def read_stream(self, folder: str) -> DataFrame:
        """Stream the non-empty `.json` files at any depth under one top-level directory.

        Spark lists the whole directory just to define a stream, so the definition is cached and
        reused across restarts.
        """
        # By default, Spark skips files that are over a week older than the newest one.
        reader = self._spark.readStream.options(
            maxFileAge="36500d", maxFilesPerTrigger=MAX_FILES_PER_BATCH
        )
        if folder not in self._streams:
            self._streams[folder] = self._json_files(reader, f"{self.root}/{folder}")
        return self._streams[folder]

    def in_bulk(self) -> AbstractContextManager[None]:
        """Temporarily configure Spark to list or read many small files per task.

        By default, Spark uses one task to list each directory or file, and one to read every few
        files. Each task reports to the driver, and listings also include every file's block locations.
        """
        num_tasks = LISTING_TASKS_PER_CORE * self._spark.sparkContext.defaultParallelism
        settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks,
            "spark.sql.sources.ignoreDataLocality": "true",
            "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
        }
        return settings_held(self._spark, settings)

    def read_everything(self) -> DataFrame:
        """Read all files, along with their `modified_at` timestamps.

        Spark's file sources skip empty and hidden files, so a separate listing adds them. Hidden
        files are never loaded and have null content.
        """
        root = self._ensure(self.root)
        visible_df = self._spark.read.format("binaryFile").load(
            root, recursiveFileLookup=True
        )
        num_partitions = self._spark.sparkContext.defaultParallelism
        schema = "path string, size bigint, modified_at timestamp"
        listing_df = create_local_dataframe(self._spark, [("", None, None)], schema)
        for level in range(LISTING_LEVELS + 1):
            list_level = partial(list_overlooked, root, level == LISTING_LEVELS)
            listing_df = listing_df.repartition(num_partitions, "path").mapInArrow(
                list_level, schema
            )
        skipped_df = listing_df.select(
            _restore_original_path(substr("path", lit(2))),
            when(col("size") == 0, ""),
            "modified_at",
        )
        return visible_df.select(
            self._relative_path(),
            make_valid_utf8(col("content").cast("string")).alias("content"),
            col("modificationTime").alias("modified_at"),
        ).union(skipped_df)

    def _ensure(self, folder: str) -> str:
        location = Location(self._spark, folder)
        location.make_folder()
        return location.absolute()

    def _json_files(
        self, reader: DataFrameReader | DataStreamReader, folder: str
    ) -> DataFrame:
        files_df = reader.text(
            self._ensure(folder),
            wholetext=True,
            recursiveFileLookup=True,
            pathGlobFilter="*.json",
        )
        return files_df.select(self._relative_path(), col("value").alias("content"))

    def _relative_path(self) -> Column:
        root_pattern = (
            rf"^[^:]+:(//[^/]*)?(/[^/]+){{{Location(self._spark, self.root).depth()}}}/"
        )
        stored_path = _decode_path(
            regexp_replace("_metadata.file_path", root_pattern, "")
        )
        return _restore_original_path(stored_path).alias("file_path")


def _restore_original_path(stored_path: Column) -> Column:
    return _decode_path(replace(stored_path, lit(NAME_PART_SEPARATOR)))


def _decode_path(path: Column) -> Column:
    """Decode a percent-encoded path. Unlike in form encoding, `+` is a literal plus sign."""
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
