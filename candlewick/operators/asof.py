"""As-of join: match each row to the nearest row in time from another table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    last,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from candlewick.functions.conversions import MICROS_PER_SECOND
from candlewick.operators.merge import union_by_name

# Time block width as a multiple N of the tolerance. About one in N right rows is replicated.
BLOCK_WIDTH_IN_TOLERANCES = 6


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance_seconds: int,
    forward: bool = False,
) -> DataFrame:
    """Join each `left` row to the latest `right` row with the same key at or before its time.

    With `forward`, match the earliest row at or after it instead. The right columns are null if
    there is no match within `tolerance_seconds`. `right` must be unique on key and time, and must
    share no other column names with `left`.

    To avoid a range join, both sides are unioned, partitioned by key and time block, and sorted.
    Right rows near the end of a block are replicated into the next one.
    """
    direction = -1 if forward else 1
    tolerance = tolerance_seconds * MICROS_PER_SECOND
    block_width = max(tolerance, MICROS_PER_SECOND) * BLOCK_WIDTH_IN_TOLERANCES
    event_time = col("_at")
    right_columns = [name for name in right.columns if name != key]

    left_rows = left.select(
        key,
        (unix_micros(left_time) * direction).alias("_at"),
        struct("*").alias("_left"),
    ).withColumn("_block", event_time - pmod(event_time, lit(block_width)))
    block_starts = [
        ts - pmod(ts, lit(block_width)) for ts in (event_time, event_time + tolerance)
    ]
    right_rows = right.select(
        key,
        (unix_micros(right_time) * direction).alias("_at"),
        struct(*right_columns).alias("_right"),
    ).withColumn("_block", explode(array_distinct(array(*block_starts))))

    is_left_row = col("_left").isNotNull()
    running_window = (
        Window.partitionBy(key, "_block")
        .orderBy("_at", is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    time_gap = event_time - unix_micros(col("_nearest")[right_time]) * direction
    return (
        union_by_name([left_rows, right_rows])
        .withColumn("_nearest", last("_right", ignorenulls=True).over(running_window))
        .filter(is_left_row)
        .withColumn("_nearest", when(time_gap <= tolerance, col("_nearest")))
        .select("_left.*", "_nearest.*")
    )
