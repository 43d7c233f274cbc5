"""Exact ranks, medians and top-N queries for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    log2,
    signum,
    struct,
    when,
    zeroifnull,
)

from candlewick.functions.conversions import widen_for_sum
from candlewick.functions.measures import percent_of
from candlewick.operators.lookups import broadcast_if_small, flag_members
from candlewick.session import run_in_parallel

# A band is a log-scale bucket of values within about 2% of each other.
# Doubles span 2**-1074 to 2**1024.
BANDS_PER_DOUBLING = 32
_DOUBLINGS_BELOW_ONE = 1_100
_NULL_BAND = 2**31


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `row_number_col`.

    For `n` up to 1000, each task limits every group to `n` rows before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(row_number_col, row_number).filter(col(row_number_col) <= n)


def flag_daily_top(
    df: DataFrame,
    date_col: str,
    member_col: str,
    order_by_flag: Mapping[str, Column],
    n: int,
) -> DataFrame:
    """Add one flag per entry of `order_by_flag`, true for each date's top `n` rows in that order.

    Rows must be unique on date and member. Ties are broken by ascending `member_col`.
    """

    def get_top_members(order_by: Column) -> DataFrame:
        top_df = top_n_per_group(df, [date_col], [order_by, member_col], n, "_place")
        return broadcast_if_small(top_df.select(date_col, member_col))

    flagged_df = df
    for flag_col, members_df in zip(
        order_by_flag,
        run_in_parallel(df.sparkSession, get_top_members, order_by_flag.values()),
    ):
        flagged_df = flag_members(
            flagged_df, members_df, [date_col, member_col], flag_col
        )
    return flagged_df


def daily_totals(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Return each date's row count (`members`) and the exact `total` of an integer column."""
    return df.groupBy(date_col).agg(
        count("*").alias("members"), F.sum(widen_for_sum(value_col)).alias("total")
    )


def with_share(
    df: DataFrame, totals_df: DataFrame, date_col: str, value_col: str, share_col: str
) -> DataFrame:
    """Add `share_col`: `value_col` as a percentage of its date's total from `daily_totals`."""
    percent = percent_of(col(value_col), col("total").cast("double"))
    joined_df = df.join(broadcast_if_small(totals_df), date_col, "left")
    return joined_df.select(*df.columns, percent.alias(share_col))


def _value_band(value: Column) -> Column:
    """Return an integer band that is non-decreasing in `value`. Nulls get the highest band."""
    shifted_log2 = log2(F.abs(value)) + _DOUBLINGS_BELOW_ONE
    band = floor(signum(value) * least(shifted_log2 * BANDS_PER_DOUBLING, lit(2.0**30)))
    return coalesce(band, lit(_NULL_BAND))


def build_value_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    descending: bool = False,
    head_fraction: float | None = None,
) -> DataFrame:
    """Return each group's distinct values with cumulative counts and sums, ordered nulls last.

    - `ties`: the number of rows with the value.
    - `rows_before`, `sum_before`: the count and sum of the values that sort earlier.
    - `group_rows`, `group_sum`: the count and sum of the group's non-null values.

    No task sorts a whole group. Rows are first aggregated by value, the distinct values are
    sorted within narrow log-scale bands, and only the band totals, of which there is a
    bounded number, are accumulated per group. Group columns must not be null.

    With `head_fraction`, bands that start beyond that fraction of a group are pruned before sorting.
    """
    numeric_value = col(value_col).cast("double")
    value_counts_df = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("ties"))
        .withColumn(
            "_band", _value_band(-numeric_value if descending else numeric_value)
        )
    )
    weighted_value = col(value_col) * col("ties")
    band_totals_df = value_counts_df.groupBy(*group_cols, "_band").agg(
        F.sum("ties").alias("_rows"), F.sum(weighted_value).alias("_sum")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_bands_window = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    non_null_rows = when(col("_band") != _NULL_BAND, col("_rows")).otherwise(0)
    offsets_df = band_totals_df.select(
        *group_cols,
        "_band",
        F.sum("_rows").over(preceding_bands_window).alias("_rows_before"),
        F.sum("_sum").over(preceding_bands_window).alias("_sum_before"),
        F.sum(non_null_rows).over(group_window).alias("group_rows"),
        F.sum("_sum").over(group_window).alias("group_sum"),
    )
    if head_fraction is not None:
        offsets_df = offsets_df.filter(
            zeroifnull("_rows_before") <= col("group_rows") * head_fraction
        )
    preceding_values_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy(desc(value_col) if descending else asc(value_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_preceding(offset_col: str, term: Column) -> Column:
        return zeroifnull(offset_col) + coalesce(
            F.sum(term).over(preceding_values_window), lit(0)
        )

    return value_counts_df.join(offsets_df, [*group_cols, "_band"]).select(
        *group_cols,
        value_col,
        "ties",
        sum_preceding("_rows_before", col("ties")).alias("rows_before"),
        sum_preceding("_sum_before", weighted_value).alias("sum_before"),
        "group_rows",
        "group_sum",
    )


def count_rows_where(condition: Column) -> Column:
    """Aggregate `build_value_distribution` output to count the rows that satisfy `condition`."""
    return F.sum(when(condition, col("ties")).otherwise(0))


def exact_median(value_col: str) -> Column:
    """Aggregate `build_value_distribution` output to the exact median of the non-null values."""
    rows_before = col("rows_before")
    group_rows = col("group_rows")
    spans_midpoint = (2 * rows_before <= group_rows) & (
        2 * (rows_before + col("ties")) >= group_rows
    )
    return avg(when(spans_midpoint, col(value_col)))


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank each group's rows by `value_col`, descending with nulls last.

    Ties share a rank and leave a gap, as in SQL `RANK`. Reads `df` twice.
    """
    ranks_df = build_value_distribution(
        df, group_cols, value_col, descending=True
    ).select(
        *group_cols,
        struct(value_col).alias("_value"),
        (col("rows_before") + 1).cast("int").alias(rank_col),
    )
    # Wrap the value in a struct to make the join key null-safe.
    keyed_df = df.withColumn("_value", struct(value_col))
    return keyed_df.join(ranks_df, [*group_cols, "_value"]).select(
        *df.columns, rank_col
    )
