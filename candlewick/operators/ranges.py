"""Assign values to ranges by binary search, without a join or a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when


def with_range_index(
    df: DataFrame, index_col: str, value: Column, lower_bounds: Column, num_ranges: int
) -> DataFrame:
    """Add `index_col`: the index of the last lower bound <= `value`, or 0 if there is none.

    `lower_bounds` is a constant, sorted array of at most `num_ranges` values. The binary
    search is unrolled into one projection per step so that it stays in whole-stage codegen.
    """
    df = df.withColumn(index_col, lit(0))
    for power in reversed(range(max(num_ranges - 1, 0).bit_length())):
        candidate_index = col(index_col) + 2**power
        should_advance = get(lower_bounds, candidate_index) <= value
        df = df.withColumn(
            index_col, when(should_advance, candidate_index).otherwise(col(index_col))
        )
    return df
