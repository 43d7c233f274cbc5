"""Exponential moving averages over whole series, computed without row-by-row iteration.

The recurrence `average = decay * average + rate * value` unrolls to a sum of values weighted by
powers of the decay. Each series is split into fixed-size blocks. Within a block that sum is a
running total, and the contribution of earlier blocks is carried over from one total per block.
"""

import math
import sys
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    max_by,
    row_number,
    when,
)

from candlewick.functions.conversions import epoch_day

# The block size is the largest that keeps weights within a block above this, to avoid underflow.
MIN_WEIGHT = 1e-100

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


class ExponentialAverage(NamedTuple):
    """An EMA of `value` with smoothing factor `rate`, seeded with the value at row `start`."""

    value: Column
    rate: float
    start: int = 0


def with_row_index(
    df: DataFrame, key_col: str, time_col: str, value_col: str, lag_col: str
) -> DataFrame:
    """Add a zero-based `row_index` per series, and the previous non-null `value_col` as `lag_col`.

    Rows are sorted only within each day; daily row counts provide each day's offset.
    """
    df = df.withColumn("_day", epoch_day(time_col))
    daily_window = Window.partitionBy(key_col).orderBy("_day")
    offsets_df = (
        df.groupBy(key_col, "_day")
        .agg(count("*").alias("_rows"), max_by(value_col, time_col).alias("_last"))
        .select(
            key_col,
            "_day",
            (F.sum("_rows").over(daily_window) - col("_rows")).alias("_offset"),
            lag("_last").over(daily_window).alias("_last_before"),
        )
    )
    intraday_window = Window.partitionBy(key_col, "_day").orderBy(time_col)
    return (
        df.withColumns(
            {
                "row_index": row_number().over(intraday_window) - 1,
                lag_col: lag(value_col).over(intraday_window),
            }
        )
        .join(offsets_df, [key_col, "_day"])
        .withColumn("row_index", col("row_index") + col("_offset"))
        .withColumn(lag_col, coalesce(lag_col, "_last_before"))
        .drop("_day", "_offset", "_last_before")
    )


def with_exponential_averages(
    df: DataFrame, key_col: str, averages: Mapping[str, ExponentialAverage]
) -> DataFrame:
    """Add one column per entry of `averages` to `with_row_index` output, which is read twice."""
    max_rate = max(average.rate for average in averages.values())
    block_size = int(math.log(MIN_WEIGHT, 1 - max_rate))
    index = col("row_index")
    index_in_block = index % block_size
    blocks_df = df.withColumn("_block", floor(index / block_size))
    block_window = Window.partitionBy(key_col).orderBy("_block")
    running_window = (
        Window.partitionBy(key_col, "_block")
        .orderBy(index)
        .rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )

    block_totals = []
    carries = []
    partial_emas = {}
    emas = {}
    for name, (value, rate, start) in averages.items():
        decay = 1 - rate
        contribution = when(index > start, value * rate).when(index == start, value)
        weight = F.pow(decay, block_size - 1 - index_in_block)
        block_totals.append(F.sum(contribution * weight).alias(name))
        carries.append(
            _decayed_lag_sum(name, block_window, decay**block_size).alias(
                f"_carry_{name}"
            )
        )
        partial_emas[name] = F.sum(contribution * weight).over(running_window) / weight
        emas[name] = col(name) + col(f"_carry_{name}") * F.pow(
            decay, index_in_block + 1
        )

    carry_df = (
        blocks_df.groupBy(key_col, "_block")
        .agg(*block_totals)
        .select(key_col, "_block", *carries)
    )
    return (
        blocks_df.withColumns(partial_emas)
        .join(carry_df, [key_col, "_block"])
        .withColumns(emas)
        .select(*df.columns, *averages)
    )


def _decayed_lag_sum(
    total_col: str, block_window: WindowSpec, block_decay: float
) -> Column:
    """Sum the decayed totals of earlier blocks, back to where the weight underflows a double."""
    max_lag = math.ceil(math.log(sys.float_info.min, block_decay)) + 1
    terms = [
        lag(total_col, i + 1, 0.0).over(block_window) * block_decay**i
        for i in range(max_lag)
    ]
    return sum(terms[1:], terms[0])
