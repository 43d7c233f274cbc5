"""Time-based filters: by the latest date in the data, by a batch's dates or by a load cursor.

Table-wide values stay inside the plan as scalar subqueries, which Spark pushes down into Parquet
scans once they are evaluated.
"""

from collections.abc import Collection
from datetime import datetime
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    lit,
    to_date,
    unix_date,
)

from candlewick.operators.lookups import broadcast_if_small
from candlewick.sources.feeds import LOADED_AT

# A set of dates is pushed down to a scan as at most this many ranges, split at the largest gaps.
MAX_PUSHDOWN_RANGES = 16


def global_max(df: DataFrame, column: str) -> Column:
    """Return a column's table-wide maximum as a scalar subquery; null if there are no rows."""
    return df.agg(F.max(column)).scalar()


def global_min(df: DataFrame, column: str) -> Column:
    """Return a column's table-wide minimum as a scalar subquery; null if there are no rows."""
    return df.agg(F.min(column)).scalar()


def filter_latest(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows with the table's latest date or timestamp."""
    return df.filter(col(column) == global_max(df, column))


def filter_trailing_days(df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Keep the rows from the table's latest date and the `days` dates before it."""
    return df.filter(col(date_col) >= df.agg(date_sub(F.max(date_col), days)).scalar())


class Days(NamedTuple):
    """The distinct entity keys and UTC dates of a batch, used to prune a large table."""

    rows: DataFrame
    subject: str | None
    time: str | None
    # Half-open [start, end) ranges, in days since the Unix epoch.
    ranges: list[tuple[int, int]]

    @classmethod
    def of(
        cls, batch_df: DataFrame, key_col: str | None, time_col: str | None
    ) -> "Days":
        """Build the filter from a batch. Either column may be `None`."""
        columns = [key_col] if key_col else []
        if not time_col:
            return cls(
                broadcast_if_small(batch_df.select(columns).distinct()),
                key_col,
                None,
                [],
            )
        days_df = broadcast_if_small(
            batch_df.select(*columns, to_date(time_col).alias(time_col)).distinct()
        )
        dates = sorted(
            row[0] for row in days_df.select(unix_date(time_col)).distinct().collect()
        )
        by_gap = sorted(range(1, len(dates)), key=lambda i: dates[i - 1] - dates[i])
        splits = sorted(
            i for i in by_gap[: MAX_PUSHDOWN_RANGES - 1] if dates[i] > dates[i - 1] + 1
        )
        bounds = pairwise([0, *splits, len(dates)] if dates else [])
        return cls(
            days_df,
            key_col,
            time_col,
            [(dates[start], dates[end - 1] + 1) for start, end in bounds],
        )

    def select(self, df: DataFrame, time_col: str | None) -> DataFrame:
        """Keep the rows whose entity key and `time_col` date match the batch (semi join)."""
        join_keys = [self.subject] if self.subject else []
        if not self.time:
            return df.join(self.rows, join_keys, "left_semi").select(df.columns)

        def day_start(day: int) -> Column:
            return date_from_unix_date(lit(day)).cast(df.schema[time_col].dataType)

        predicates = [
            (df[time_col] >= day_start(lo)) & (df[time_col] < day_start(hi))
            for lo, hi in self.ranges
        ]
        dated_df = df.filter(reduce(or_, predicates, lit(False))).withColumn(
            "_date", to_date(time_col)
        )
        days_df = self.rows.withColumnRenamed(self.time, "_date")
        return dated_df.join(days_df, [*join_keys, "_date"], "left_semi").select(
            df.columns
        )

    def others(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return the rows that `select` filters out (anti join)."""
        join_keys = [self.subject, "_date"] if self.subject else ["_date"]
        days_df = self.rows.withColumnRenamed(self.time, "_date")
        dated_df = df.withColumn("_date", to_date(time_col))
        return dated_df.join(days_df, join_keys, "left_anti").select(df.columns)


def exclude_loads(df: DataFrame, load_timestamps: Collection[datetime]) -> DataFrame:
    return df.filter(~col(LOADED_AT).isin(*load_timestamps)) if load_timestamps else df


def filter_after_cursor(df: DataFrame, cursor: datetime | None) -> DataFrame:
    """Keep the rows loaded after the cursor, or all rows if there is no cursor."""
    return df if cursor is None else df.filter(col(LOADED_AT) > cursor)


def filter_through_cursor(df: DataFrame, cursor: datetime | None) -> DataFrame:
    """Keep the rows loaded at or before the cursor, or no rows if there is no cursor."""
    return df.filter(lit(False) if cursor is None else col(LOADED_AT) <= cursor)


def get_prior_load_watermarks(df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Return the watermark `reached` per key and load: the key's max `time_col` in earlier loads.

    Rows with a null load timestamp sort before every load.
    """
    prior_loads = (
        Window.partitionBy(key_col)
        .orderBy(LOADED_AT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(key_col, LOADED_AT)
        .agg(F.max(time_col).alias("latest"))
        .select(key_col, LOADED_AT, F.max("latest").over(prior_loads).alias("reached"))
    )
