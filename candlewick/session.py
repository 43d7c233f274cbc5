"""Spark session configuration, shared scratch storage and concurrent job execution."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no column statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge session windows before the shuffle to reduce the rows shuffled for hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    # Each Arrow batch sent to Python is copied several times, all outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": 4
    * 2**20,
}

_shared_folder_lock = threading.Lock()
_overrides_lock = threading.Lock()
# Maps (session, config key) to the override's reference count and the original value.
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that the jobs rely on to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    local_settings = _local_disk_settings(spark) if is_single_machine(spark) else {}
    for key, value in (DEFAULT_SETTINGS | local_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _local_disk_settings(spark: SparkSession) -> dict[str, int]:
    """Tune file listing and open cost for local disk; Spark's defaults assume remote storage."""
    num_cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
        "spark.sql.files.openCostInBytes": 2**18,
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("candlewick").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording the Python call site of every column makes plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Runs and micro-batches repeat the same few hundred stages; cache their generated code.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="candlewick-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. It then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not folder:
            if not is_single_machine(spark):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = _local_temp_folder().name
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/candlewick-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written_out(
    rows: DataFrame, compression: str | None = None, folder: str | None = None
) -> DataFrame:
    """Materialize `rows` as Parquet, for iterative state or reads that benefit from column pruning.

    A checkpoint inherits its plan's size estimate. Joins multiply estimates, so after a dozen
    iterations Spark would spend minutes computing them. Files report their actual size.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_folder(spark)
    rows.write.parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each action's shuffle files as soon as the action completes.

    Otherwise they accumulate on executor disks until a later garbage collection.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def settings_held(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings.

    Overrides are reference-counted, so a value is restored only when the last concurrent job exits.
    """
    with _overrides_lock:
        for key, value in settings.items():
            ref_count, original_value = _active_overrides.get((spark, key)) or (
                0,
                spark.conf.get(key, None),
            )
            spark.conf.set(key, value)
            _active_overrides[spark, key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                ref_count, original_value = _active_overrides.pop((spark, key))
                if ref_count > 1:
                    _active_overrides[spark, key] = ref_count - 1, original_value
                elif original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def repartition_across_cores(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns` across all cores before a CPU-intensive step.

    Without an explicit partition count, AQE would coalesce the partitions by byte size.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *columns)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` concurrently on a small number of independent items so they share the cluster.

    All jobs run to completion before the first failure, if any, is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
