"""Window calculations over time series, where a single series may be too large for one task.

A series is the rows of one non-null `key`, unique on a non-null `time` in whole seconds, so each
hour or day holds a bounded number of rows. A long series is only sorted in such chunks; state
that crosses chunk boundaries is computed from one aggregate row per chunk.

Each operator reads its input more than once, so pass a stored table or a materialized DataFrame.

If `stripes` is given, the result is range-partitioned by key into that many partitions.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    first,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    timestamp_seconds,
    try_divide,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from candlewick.functions.conversions import SECONDS_PER_DAY, epoch_day, epoch_hour
from candlewick.session import get_shuffle_partitions

CHUNK_ROWS = 20_000
# A series is split into chunks if it exceeds this fraction of a task's rows, or this row count.
SKEW_TASK_FRACTION = 0.25
MAX_UNSPLIT_SERIES_ROWS = 1_000_000
# Up to these limits, skewed series are filtered by key and their chunk map is broadcast.
MAX_NAMED_SERIES = 10_000
MAX_BROADCAST_ROWS = 1_000_000

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def apply_series_window(
    df: DataFrame,
    key: str,
    time: str,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    behind: int,
    ahead: int = 0,
    stripes: int | None = None,
) -> DataFrame:
    """Apply `window_fn` to add columns using at most `behind` preceding and `ahead` following rows.

    The result is the same as for a window over each whole series. An initial job detects skewed
    series. These are split into chunks that overlap enough to fill their window frames, and the
    overlapping rows are dropped afterwards.
    """
    chunk_map_df = _build_chunk_map(df, key, time, behind, ahead)
    if chunk_map_df is None:
        return window_fn(
            _repartition_into_stripes(df, stripes, key),
            Window.partitionBy(key).orderBy(time),
        )
    hour = epoch_hour(time)
    same_key_and_day = (col(key) == col("_key")) & (epoch_day(time) == col("_day"))
    is_owned = col("_chunk").isNull() | hour.between(col("_own_from"), col("_own_to"))
    chunked_df = df.join(
        chunk_map_df, same_key_and_day & hour.between(col("_from"), col("_to")), "left"
    ).select(*df.columns, "_chunk", is_owned.alias("_own"))
    window = Window.partitionBy(key, "_chunk").orderBy(time)
    result_df = window_fn(
        _repartition_into_stripes(chunked_df, stripes, key, "_chunk"), window
    )
    return result_df.filter("_own").drop("_chunk", "_own")


def _repartition_into_stripes(
    df: DataFrame, stripes: int | None, *columns: str
) -> DataFrame:
    return df.repartitionByRange(stripes, *columns) if stripes else df


def _find_skewed_series(df: DataFrame, key: str, time: str) -> list[Row] | None:
    """Return `name`, `length` and `days` for each skewed series, or `None` if too many to collect."""
    length = col("length")
    lengths_df = df.groupBy(key).agg(
        F.count("*").alias("length"),
        (epoch_day(F.max(time)) - epoch_day(F.min(time)) + 1).alias("days"),
    )
    # Short series are aggregated into one row, which still counts towards the total.
    longest_series = (
        lengths_df.groupBy(when(length > CHUNK_ROWS, col(key)).alias("name"))
        .agg(F.sum(length).alias("length"), F.max("days").alias("days"))
        .orderBy(col("name").isNotNull(), length.desc())
        .take(MAX_NAMED_SERIES)
    )
    rows_per_task = sum(
        series.length for series in longest_series
    ) / get_shuffle_partitions(df.sparkSession)
    skew_threshold = min(
        max(CHUNK_ROWS, rows_per_task * SKEW_TASK_FRACTION), MAX_UNSPLIT_SERIES_ROWS
    )
    skewed_series = [
        series
        for series in longest_series
        if series.name is not None and series.length > skew_threshold
    ]
    is_truncated = (
        skewed_series
        and len(longest_series) == MAX_NAMED_SERIES
        and longest_series[-1].length > skew_threshold
    )
    return None if is_truncated else skewed_series


def _build_chunk_map(
    df: DataFrame, key: str, time: str, behind: int, ahead: int
) -> DataFrame | None:
    """Return chunk bounds for skewed series, with a broadcast hint if small; `None` if no skew."""
    skewed_series = _find_skewed_series(df, key, time)
    if skewed_series is None:
        return _compute_chunk_bounds(df, key, time, behind, ahead)
    if not skewed_series:
        return None
    skewed_df = df.filter(col(key).isin([series.name for series in skewed_series]))
    chunk_map_df = _compute_chunk_bounds(skewed_df, key, time, behind, ahead)
    # One row per day and per chunk boundary, replicated for its own chunk and overlapping chunks.
    replication_factor = 3 + (behind + ahead) // CHUNK_ROWS
    estimated_rows = (
        sum(series.days + series.length // CHUNK_ROWS for series in skewed_series)
        * replication_factor
    )
    return (
        broadcast(chunk_map_df)
        if estimated_rows <= MAX_BROADCAST_ROWS
        else chunk_map_df
    )


def _compute_chunk_bounds(
    df: DataFrame, key: str, time: str, behind: int, ahead: int
) -> DataFrame:
    """Return, per chunk and day, the hour range it owns and the wider range including overlap."""
    hour = col("hour")
    series_window = Window.partitionBy("_key")
    hourly_counts_df = (
        df.groupBy(col(key).alias("_key"), epoch_hour(time).alias("hour"))
        .agg(F.count("*").alias("rows"))
        .withColumn("through", F.sum("rows").over(series_window.orderBy(hour)))
        .withColumn("fullest_hour", F.max("rows").over(series_window))
    )

    def get_chunk_id(row_number: Column) -> Column:
        return floor(greatest(row_number, lit(0)) / CHUNK_ROWS)

    # An hour belongs to the chunk of its first row, so a chunk can overrun by up to one hour.
    first_row = col("through") - col("rows")
    overlap_start = first_row - ahead - col("fullest_hour") if ahead else first_row
    chunk_ids = sequence(
        get_chunk_id(overlap_start), get_chunk_id(col("through") - 1 + behind)
    )
    owned_hour = when(col("_chunk") == get_chunk_id(first_row), hour)
    return (
        hourly_counts_df.withColumn("_chunk", explode(chunk_ids))
        .groupBy("_key", "_chunk", floor(hour / 24).cast("int").alias("_day"))
        .agg(
            F.min(hour).alias("_from"),
            F.max(hour).alias("_to"),
            F.min(owned_hour).alias("_own_from"),
            F.max(owned_hour).alias("_own_to"),
        )
    )


def with_previous_value(
    df: DataFrame, key: str, time: str, value_col: str, previous_col: str
) -> DataFrame:
    """Add `previous_col`: `value_col` from the series' preceding row, regardless of the time gap."""

    def add_lag(chunk_df: DataFrame, window: WindowSpec) -> DataFrame:
        return chunk_df.withColumn(previous_col, lag(value_col).over(window))

    return apply_series_window(df, key, time, add_lag, behind=1)


def with_rolling_mean(
    chunk_df: DataFrame, window: WindowSpec, value_col: str, behind: int, mean: str
) -> DataFrame:
    """Add the mean of the non-null values in the current row and the `behind` preceding rows.

    Use within `apply_series_window`. Spark recomputes a sliding frame for every row. For integers,
    the difference of two running totals gives the same sum exactly and in constant time; the
    totals are split into high and low 32-bit halves to avoid overflow.
    """
    if not isinstance(chunk_df.schema[value_col].dataType, IntegralType):
        return chunk_df.withColumn(
            mean, avg(value_col).over(window.rowsBetween(-behind, 0))
        )
    long_value = col(value_col).cast("bigint")
    running_window = window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
    running_totals = {
        "_high": F.sum(shiftright(long_value, 32)).over(running_window),
        "_low": F.sum(long_value.bitwiseAND(2**32 - 1)).over(running_window),
        "_count": F.count(long_value).over(running_window),
    }
    high, low, count = (
        col(name) - coalesce(lag(name, behind + 1).over(window), lit(0))
        for name in running_totals
    )
    average = try_divide(high * 2.0**32 + low, count)
    return (
        chunk_df.withColumns(running_totals)
        .withColumn(mean, average)
        .drop(*running_totals)
    )


def with_running_max(
    df: DataFrame, key: str, time: str, value: Column, name: str
) -> DataFrame:
    """Add the running maximum of `value` within each series, including the current row."""
    df = df.withColumn("_day", epoch_day(time))
    prior_days_window = (
        Window.partitionBy(key).orderBy("_day").rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    prior_max_df = (
        df.groupBy(key, "_day")
        .agg(F.max(value).alias("_max"))
        .select(key, "_day", F.max("_max").over(prior_days_window).alias("_carried"))
    )
    intraday_window = (
        Window.partitionBy(key, "_day")
        .orderBy(time)
        .rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )
    return (
        df.withColumn(name, F.max(value).over(intraday_window))
        .join(prior_max_df, [key, "_day"])
        .withColumn(name, greatest(name, "_carried"))
        .drop("_day", "_carried")
    )


def with_trailing_means(
    df: DataFrame,
    key: str,
    time: str,
    value_col: str,
    spans: Mapping[str, int],
    previous_col: str | None = None,
    days_filter_df: DataFrame | None = None,
    stripes: int | None = None,
) -> DataFrame:
    """Add trailing means of a non-null `value_col` per span of days, and optionally its lag.

    A frame ends at the current row and includes both bounds. It has three parts: the rest of its
    first day, the full days in between, and the current day so far. Full days come from daily
    totals. For the first part, each value is replicated into the day one span later. All parts
    are running sums, so the cost does not depend on the number of rows in a frame. Nothing is
    subtracted, so an outlier causes no rounding error once it has left the frame.

    `days_filter_df` holds (key, date) pairs and limits the result to those days. Rows and replicas
    on other days are dropped before the shuffle. With `stripes`, a non-skewed series is instead
    shuffled whole and replicated only after the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (key, time, value_col)]
    span_days = sorted(set(spans.values()))
    shift = col("_shift")
    shifts = lit([0, *span_days])
    is_totals_row = col("_totals").isNotNull()
    skewed_series = _find_skewed_series(df, key, time) if stripes else None
    is_split = (
        lit(True)
        if skewed_series is None
        else col(key).isin([series.name for series in skewed_series])
    )

    # Rows of an unsplit series are not replicated yet, so their `_shift` and `_piece` are null.
    pre_shuffle_shifts = explode_outer(when(is_split, shifts))
    passthrough_cols = [
        when(zeroifnull(shift) == 0, col(name)).alias(name) for name in other_cols
    ]
    totals_df = _aggregate_full_days(df, key, time, value_col, span_days).withColumn(
        "_shift", lit(0)
    )
    chunked_df = (
        df.withColumn("_shift", pre_shuffle_shifts)
        .select(key, time, value_col, *passthrough_cols, shift)
        .unionByName(totals_df, allowMissingColumns=True)
        .dropna(subset=[key, time])
        .withColumn("_piece", when(is_split, epoch_day(time) + shift))
    )
    second_of_day = when(is_totals_row, SECONDS_PER_DAY).otherwise(
        pmod(unix_seconds(time), SECONDS_PER_DAY)
    )
    replicated_df = (
        _repartition_into_stripes(chunked_df, stripes, key, "_piece")
        .withColumn(
            "_shift", explode(when(shift.isNull(), shifts).otherwise(array(shift)))
        )
        .withColumns({"_day": epoch_day(time) + shift, "_second": second_of_day})
    )
    if days_filter_df is not None:
        filter_keys_df = days_filter_df.select(
            key, unix_date(days_filter_df.columns[1]).alias("_day")
        )
        replicated_df = replicated_df.join(filter_keys_df, [key, "_day"], "left_semi")
    day_window = Window.partitionBy(key, *(["_piece"] if stripes else []), "_day")
    rest_of_day_window = day_window.orderBy(
        desc("_second"), desc("_shift")
    ).rowsBetween(_UNBOUNDED_PRECEDING, 0)
    intraday_window = day_window.orderBy("_second")

    prior_day_exprs = {"_whole": first("_totals").over(rest_of_day_window)}
    for days in span_days:
        shifted_value = when(shift == days, col(value_col))
        prior_day_exprs[f"_first_sum{days}"] = F.sum(shifted_value).over(
            rest_of_day_window
        )
        prior_day_exprs[f"_first_count{days}"] = F.count(shifted_value).over(
            rest_of_day_window
        )
    current_day_exprs = {
        "_own_sum": F.sum(value_col).over(
            intraday_window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
        ),
        "_own_count": F.row_number().over(intraday_window),
        "_just_before": lag(value_col).over(intraday_window),
    }

    def get_frame_total(agg_name: str, days: int) -> Column:
        prior_total = zeroifnull(f"_first_{agg_name}{days}") + zeroifnull(
            f"_whole.{agg_name}{days}"
        )
        return prior_total + col(f"_own_{agg_name}")

    return (
        replicated_df.withColumns(prior_day_exprs)
        .filter((shift == 0) & ~is_totals_row)
        .withColumns(current_day_exprs)
        .select(
            *df.columns,
            *[
                (get_frame_total("sum", n) / get_frame_total("count", n)).alias(name)
                for name, n in spans.items()
            ],
            *(
                [coalesce("_just_before", "_whole.last").alias(previous_col)]
                if previous_col
                else []
            ),
        )
    )


def _aggregate_full_days(
    df: DataFrame, key: str, time: str, value_col: str, span_days: list[int]
) -> DataFrame:
    """Return one row per series and day with a `_totals` struct: the sum and count over the full
    days of each span ending on that day, and the last value before that day."""
    series_window = Window.partitionBy(key).orderBy("_day")
    total_fields = [lag("_last").over(series_window).alias("last")]
    for days in span_days:
        for agg_name in ("sum", "count"):
            full_days_total = F.sum(f"_{agg_name}").over(
                series_window.rangeBetween(1 - days, -1)
            )
            total_fields.append(
                (full_days_total if days > 1 else lit(0)).alias(f"{agg_name}{days}")
            )
    daily_df = df.groupBy(key, epoch_day(time).alias("_day")).agg(
        F.sum(value_col).alias("_sum"),
        F.count("*").alias("_count"),
        max_by(value_col, time).alias("_last"),
    )
    day_start = timestamp_seconds(col("_day").cast("bigint") * SECONDS_PER_DAY)
    return daily_df.select(
        key, day_start.alias(time), struct(*total_fields).alias("_totals")
    )
