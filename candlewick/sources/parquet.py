"""Write a new directory of Parquet files, clustered and partitioned by period."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from candlewick.operators.clustering import FilePlan, TableLayout, StripePlan
from candlewick.session import materialize
from candlewick.sources.folders import Location

_PERIOD_COLUMN = "period_start_day"
# Parquet v2 delta-encodes integers and timestamps. Row groups are kept small because a scan cannot
# split them, and a row group of envelopes expands to about 40 times its size when read.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 8 * 2**20,
}

ClusteringGuide = DataFrame | FilePlan | StripePlan | None


class WriteResult(NamedTuple):
    """Row count, latest timestamp and partitions of a write. `periods` is `[None]` if unpartitioned."""

    rows: int
    latest_micros: int | None
    periods: list[int | None]


def period_folder(folder: str, period: int | None) -> str:
    return folder if period is None else f"{folder}/{_PERIOD_COLUMN}={period}"


def write_folder(
    df: DataFrame, path: str, layout: TableLayout, guide: ClusteringGuide, loose: bool
) -> WriteResult:
    """Write `df` according to `layout`, or without clustering or partitioning if `loose` is set.

    `guide` is a `FilePlan` or a DataFrame to build one from. If it is `None`, `df` is materialized
    and used to build the plan. With a `StripePlan`, rows are written without a shuffle.
    """
    sort_cols = [name for name in (layout.subject, layout.time) if name and not loose]
    partition_cols = (
        [_PERIOD_COLUMN] if layout.time in sort_cols and layout.period else []
    )
    is_striped = isinstance(guide, StripePlan)
    options = dict(_PARQUET_OPTIONS)
    if sort_cols and not is_striped:
        if guide is None:
            df = guide = materialize(df)
        plan = guide if isinstance(guide, FilePlan) else FilePlan.of(guide, layout)
        df = plan.deal(df)
    observation = Observation()
    latest_micros = F.max(unix_micros(layout.instant()))
    df = df.observe(
        observation, count("*").alias("rows"), latest_micros.alias("latest")
    )
    if partition_cols:
        df = df.withColumn(_PERIOD_COLUMN, layout.period_start())
    if is_striped:
        df = guide.sort(df, partition_cols)
        options["maxRecordsPerFile"] = guide.file_rows
    elif sort_cols:
        df = df.sortWithinPartitions(*partition_cols, *sort_cols)
    df.write.options(**options).parquet(path, partitionBy=partition_cols)

    periods = [None]
    if partition_cols:
        partition_dirs = Location(df.sparkSession, path).names(f"{_PERIOD_COLUMN}=*")
        periods = [int(name.partition("=")[2]) for name in partition_dirs]
    return WriteResult(observation.get["rows"], observation.get["latest"], periods)
