"""Find the days with rows not yet published to a history table, and the days they depend on.

A history table has one row per input row, and neither side ever deletes rows. A group is therefore
complete if and only if its row counts match, which can be checked without shuffling row keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, lit, unix_date

from candlewick.operators.slices import Days
from candlewick.session import materialize


def _flag_pending_groups(
    source: DataFrame, published: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    signed = source.select(*group_cols, lit(1).alias("sign")).union(
        published.select(*group_cols, lit(-1))
    )
    return signed.groupBy(*group_cols).agg((F.sum("sign") != 0).alias("is_open"))


def find_pending_dates(source: DataFrame, published: DataFrame, date_col: str) -> Days:
    """Return the dates that have unpublished rows."""
    return Days.of(
        _flag_pending_groups(source, published, [date_col]).filter("is_open"),
        None,
        date_col,
    )


def find_pending_days_with_lookback(
    source: DataFrame, published: DataFrame, key: str, date_col: str, lookback_days: int
) -> tuple[Days, Days]:
    """Return each key's days with unpublished rows, and those days plus the `lookback_days` before.

    The second result also includes the day of the preceding row, even outside the lookback window.
    """
    date_window = Window.partitionBy(key).orderBy(unix_date(date_col))
    in_lookback = F.max("is_open").over(date_window.rangeBetween(0, lookback_days))
    required_days = materialize(
        _flag_pending_groups(source, published, [key, date_col])
        .withColumn("is_needed", in_lookback | lead("is_open").over(date_window))
        .filter("is_needed")
    )
    return Days.of(required_days.filter("is_open"), key, date_col), Days.of(
        required_days, key, date_col
    )
