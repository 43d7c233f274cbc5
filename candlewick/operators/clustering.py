"""Cluster rows into files so that a filter on subject or time can skip most files.

This is sort-tile-recursive packing (Leutenegger, Lopez and Edgington, 1997). For n files, rows are
split by time quantiles into about sqrt(n) slabs (time ranges), and each slab by subject quantiles.
Either filter then reads about sqrt(n) files, however skewed or correlated the two columns are.
"""

import json
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_trunc,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    unix_date,
    zeroifnull,
)

from candlewick.functions.conversions import epoch_hour
from candlewick.functions.nested import quoted
from candlewick.operators.ranges import with_range_index

_EXACT_TYPES = ("string", "int", "bigint", "date", "timestamp")
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a table, clustered by `subject` and a non-null `time` column.

    If `time` is set, the table is partitioned by `period` ("day", "week", "month" or "year").
    The target file size is `file_rows` rows. It is reduced, down to `smallest_file_rows`, if a
    write would otherwise produce fewer than `files_per_write` files (default: one per core).
    """

    subject: str | None = None
    time: str | None = None
    period: str | None = "month"
    file_rows: int = 2_000_000
    smallest_file_rows: int = 10_000
    files_per_write: int | None = None

    def instant(self) -> Column:
        return (col(self.time) if self.time else lit(0)).cast("timestamp")

    def period_start(self) -> Column:
        """Return the start of each row's period in epoch days, or 0 if there are no periods."""
        if not (self.time and self.period):
            return lit(0)
        return unix_date(date_trunc(self.period, self.instant()).cast("date"))


@dataclass(frozen=True)
class FilePlan:
    """Slab start hours for a write, plus file boundaries (`cuts`) if `files` outnumber slabs."""

    layout: TableLayout
    slab_hours: list[int]
    files: int
    cuts: Column | None = None

    @classmethod
    def of(cls, reference_df: DataFrame, layout: TableLayout) -> "FilePlan":
        """Build a plan from a cheap-to-read DataFrame with similar subjects and times to the output.

        A job's stored input works well. An unrepresentative one skews file sizes but loses no rows.
        """
        slabs = _plan_time_ranges(reference_df, layout)
        files_per_slab = [math.ceil(slab.rows / slab.file_rows) for slab in slabs]
        plan = cls(layout, [slab.first_hour for slab in slabs], sum(files_per_slab))
        if plan.files == len(slabs):
            return plan
        boundaries = _compute_file_boundaries(
            plan._with_slab(reference_df),
            plan._subject(),
            _array_literal(files_per_slab, "array<int>"),
        )
        return replace(plan, cuts=boundaries)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per file, in a single shuffle without sampling."""
        if not self.files:
            return df
        if self.cuts is None:
            return (
                self._with_slab(df).repartitionById(self.files, "_slab").drop("_slab")
            )
        range_key = struct(
            "_slab",
            self._subject().alias("subject"),
            _row_hash_fraction(df).alias("fraction"),
        )
        indexed_df = with_range_index(
            self._with_slab(df), "_file", range_key, self.cuts, self.files
        )
        return indexed_df.repartitionById(self.files, "_file").drop("_slab", "_file")

    def _subject(self) -> Column:
        return col(self.layout.subject) if self.layout.subject else lit(0)

    def _with_slab(self, df: DataFrame) -> DataFrame:
        return _with_slab(df, self.layout, self.slab_hours)


@dataclass(frozen=True)
class StripePlan:
    """File plan for data already range-partitioned by subject into `stripes`, one per task.

    Clustering such data needs no shuffle. Each task sorts its partition by time slab and starts
    a new file every `file_rows` rows.
    """

    layout: TableLayout
    slab_hours: list[int]
    stripes: int
    file_rows: int

    @classmethod
    def of(
        cls, reference_df: DataFrame, layout: TableLayout, max_stripe_rows: int
    ) -> "StripePlan":
        """Build a plan as in `FilePlan.of`, with at most about `max_stripe_rows` rows per task."""
        total_rows = reference_df.count()
        num_cores = reference_df.sparkSession.sparkContext.defaultParallelism
        max_files = max(math.ceil(total_rows / layout.smallest_file_rows), 1)
        grid_size = math.ceil(
            math.sqrt(min(layout.files_per_write or num_cores, max_files))
        )
        # Most files span two slabs, so split more finely by time than by subject.
        num_slabs = grid_size * 3 // 2
        num_stripes = max(
            grid_size,
            min(num_cores, max_files // num_slabs),
            math.ceil(total_rows / max_stripe_rows),
        )
        slab_rows = max(math.ceil(total_rows / num_slabs), 1)
        time_layout = replace(
            layout, subject=None, file_rows=slab_rows, smallest_file_rows=slab_rows
        )
        slab_hours = (
            [slab.first_hour for slab in _plan_time_ranges(reference_df, time_layout)]
            if num_slabs > 1
            else []
        )
        return cls(
            layout,
            slab_hours,
            num_stripes,
            min(math.ceil(slab_rows / num_stripes), layout.file_rows),
        )

    def sort(self, df: DataFrame, partition_cols: list[str]) -> DataFrame:
        """Sort within partitions by `partition_cols`, slab, subject and time."""
        sort_cols = [*partition_cols, "_slab", self.layout.subject, self.layout.time]
        indexed_df = _with_slab(df, self.layout, self.slab_hours)
        return indexed_df.sortWithinPartitions(*sort_cols).drop("_slab")


def _with_slab(df: DataFrame, layout: TableLayout, slab_hours: list[int]) -> DataFrame:
    lower_bounds = _array_literal(slab_hours, "array<bigint>")
    return with_range_index(
        df, "_slab", epoch_hour(layout.instant()), lower_bounds, len(slab_hours)
    )


def _array_literal(values: list, data_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(values)), data_type)


def _plan_time_ranges(reference_df: DataFrame, layout: TableLayout) -> list[Row]:
    """Split each period into sorted, hour-aligned slabs with `first_hour`, `rows` and `file_rows`."""
    hourly_counts_df = reference_df.groupBy(
        layout.period_start().alias("period"),
        epoch_hour(layout.instant()).alias("hour"),
    ).count()
    target_files = (
        layout.files_per_write
        or reference_df.sparkSession.sparkContext.defaultParallelism
    )
    uncapped_file_rows = greatest(
        ceil(col("total") / target_files), lit(layout.smallest_file_rows)
    )
    file_rows = least(uncapped_file_rows, lit(layout.file_rows))
    slab_rows = (
        sqrt(file_rows.cast("double") * col("total")) if layout.subject else file_rows
    )

    period_window = Window.partitionBy("period")
    period_rows = F.sum("count").over(period_window)
    preceding_rows = zeroifnull(
        F.sum("count").over(
            period_window.orderBy("hour").rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
    )
    slabs_df = (
        hourly_counts_df.withColumn("total", F.sum("count").over(Window.partitionBy()))
        .withColumn(
            "slab",
            floor(preceding_rows / period_rows * F.round(period_rows / slab_rows)),
        )
        .groupBy("period", "slab", file_rows.alias("file_rows"))
        .agg(F.min("hour").alias("first_hour"), F.sum("count").alias("rows"))
    )
    return sorted(slabs_df.collect(), key=lambda slab: slab.first_hour)


def _compute_file_boundaries(
    reference_df: DataFrame, subject: Column, files_per_slab: Column
) -> Column:
    """Return the sorted start keys of the files, which may split a subject's rows at `fraction`."""
    slab_window = Window.partitionBy("_slab")
    preceding_rows = zeroifnull(
        F.sum("count").over(
            slab_window.orderBy("subject").rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
    )
    num_files = files_per_slab[col("_slab")].cast("double")
    boundaries_df = (
        reference_df.groupBy("_slab", subject.alias("subject"))
        .count()
        .withColumn(
            "start", preceding_rows * num_files / F.sum("count").over(slab_window)
        )
        .withColumn(
            "end",
            (preceding_rows + col("count"))
            * num_files
            / F.sum("count").over(slab_window),
        )
        .filter(ceil("start") < ceil("end"))
        .withColumn("cut", explode(sequence(ceil("start"), ceil("end") - 1)))
    )
    fraction = (col("cut") - col("start")) / (col("end") - col("start"))
    keys_df = boundaries_df.select(
        struct("_slab", "subject", fraction.alias("fraction")).alias("key")
    )
    json_keys = [json_key for (json_key,) in keys_df.select(to_json("key")).collect()]
    array_type = f"array<{keys_df.schema[0].dataType.simpleString()}>"
    return sort_array(
        _array_literal([json.loads(json_key) for json_key in json_keys], array_type)
    )


def _row_hash_fraction(df: DataFrame) -> Column:
    """Hash each row to a value in [0, 1), used as a salt to spread a skewed subject across files.

    Doubles are excluded: a sum recomputed after an executor failure may differ in its last
    digit, which must not move the row to another file.
    """
    exact_cols = [quoted(name) for name, dtype in df.dtypes if dtype in _EXACT_TYPES]
    return F.hash(struct(*exact_cols)) / 2.0**32 + 0.5
