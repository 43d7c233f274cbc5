"""Reports on the irregular, roughly hourly time series of price, market cap and volume."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    trunc,
    try_divide,
    unix_seconds,
    when,
)

from candlewick.functions.conversions import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_date
from candlewick.functions.measures import is_spike, percent_change
from candlewick.operators.lookups import broadcast_if_small
from candlewick.operators.ranking import top_n_per_group
from candlewick.operators.series import (
    apply_series_window,
    with_rolling_mean,
    with_running_max,
)
from candlewick.operators.slices import global_max
from candlewick.plans.kpi import (
    SPIKE_HISTORY_ROWS,
    with_daily_context,
    with_volume_spikes,
)
from candlewick.session import materialize

TIME_COLUMN = "hour_timestamp"
MEASURE_COLUMNS = ("price_usd", "market_cap_usd", "volume_usd")
MAX_FORWARD_FILL_SECONDS = SECONDS_PER_DAY


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each coin, with a volume spike flag and its staleness.

    Only the rows in that reading's rolling window are shuffled.
    """
    recent_readings = top_n_per_group(
        readings, ["coin_id"], [desc(TIME_COLUMN)], SPIKE_HISTORY_ROWS + 1, "age"
    )
    latest = materialize(
        recent_readings.groupBy("coin_id").agg(
            F.max(TIME_COLUMN).alias(TIME_COLUMN),
            min_by("price_usd", "age").alias("price_usd"),
            min_by("volume_usd", "age").alias("volume_usd"),
            avg("volume_usd").alias("avg_volume_7d"),
        )
    )
    return latest.select(
        "*",
        is_spike(col("volume_usd"), col("avg_volume_7d")).alias("is_volume_spike"),
        (
            unix_seconds(global_max(latest, TIME_COLUMN)) - unix_seconds(TIME_COLUMN)
        ).alias("seconds_behind"),
    )


def resample_hourly(
    readings: DataFrame, max_fill_seconds: int = MAX_FORWARD_FILL_SECONDS
) -> DataFrame:
    """Resample each coin's readings to an hourly grid, forward-filling for up to `max_fill_seconds`.

    Each reading fills the hours from its own timestamp (inclusive) to the next reading (exclusive).
    """
    epoch_seconds = unix_seconds(TIME_COLUMN)

    def add_interval_end(chunk: DataFrame, window: WindowSpec) -> DataFrame:
        return chunk.withColumn(
            "current_until",
            coalesce(lead(epoch_seconds).over(window) - 1, epoch_seconds),
        )

    first_hour = ceil(epoch_seconds / SECONDS_PER_HOUR)
    last_hour = floor(
        least("current_until", epoch_seconds + max_fill_seconds) / SECONDS_PER_HOUR
    )
    return (
        apply_series_window(
            readings, "coin_id", TIME_COLUMN, add_interval_end, behind=0, ahead=1
        )
        .filter(first_hour <= last_hour)
        .withColumn("filled", explode(sequence(first_hour, last_hour)))
        .select(
            "coin_id",
            timestamp_seconds(col("filled") * SECONDS_PER_HOUR).alias("grid_hour"),
            *MEASURE_COLUMNS,
            (col("filled") * SECONDS_PER_HOUR - epoch_seconds).alias("age_seconds"),
        )
    )


def compute_max_drawdowns(readings: DataFrame) -> DataFrame:
    """Compute each coin's maximum and current drawdown, with peak, trough and recovery timestamps."""
    price = col("price_usd")
    timestamp = col(TIME_COLUMN)
    prices = readings.select("coin_id", timestamp, price)
    drawdown = percent_change(price, col("peak"))
    trough = struct(
        drawdown.alias("max_drawdown_pct"), timestamp.alias("trough"), "peak"
    )
    max_drawdowns = (
        with_running_max(prices, "coin_id", TIME_COLUMN, price, "peak")
        .groupBy("coin_id")
        .agg(
            F.min(trough).alias("worst"),
            max_by(drawdown, timestamp).alias("current_drawdown_pct"),
        )
        .select("coin_id", "worst.*", "current_drawdown_pct")
    )
    has_drawdown = col("max_drawdown_pct") < 0
    # No price before the trough exceeds the peak, so the first row with price >= peak is the peak.
    return (
        prices.join(broadcast_if_small(max_drawdowns), "coin_id")
        .filter(price >= col("peak"))
        .groupBy("coin_id", "max_drawdown_pct")
        .agg(
            F.min(when(has_drawdown, timestamp)).alias("peak_at"),
            F.min(when(has_drawdown, col("trough"))).alias("trough_at"),
            F.min(when(has_drawdown & (timestamp > col("trough")), timestamp)).alias(
                "recovered_at"
            ),
            F.min("current_drawdown_pct").alias("current_drawdown_pct"),
        )
    )


def find_spike_episodes(readings: DataFrame) -> DataFrame:
    """Group consecutive volume spikes into episodes, each with its peak volume and price change."""
    volume = col("volume_usd")
    avg_volume = col("avg_volume_7d")

    def flag_episode_starts(chunk: DataFrame, window: WindowSpec) -> DataFrame:
        averaged = with_rolling_mean(
            chunk, window, "volume_usd", SPIKE_HISTORY_ROWS, "avg_volume_7d"
        )
        return averaged.withColumn(
            "spikes", is_spike(volume, avg_volume).eqNullSafe(True)
        ).select(
            "*",
            when(~lag("spikes", 1, False).over(window), col(TIME_COLUMN)).alias(
                "start"
            ),
            lag("price_usd").over(window).alias("price_before"),
        )

    # Look back one row more than the rolling mean needs so the previous row's flag is also correct.
    flagged = apply_series_window(
        readings, "coin_id", TIME_COLUMN, flag_episode_starts, SPIKE_HISTORY_ROWS + 1
    )
    spikes = materialize(flagged.filter("spikes"))
    price_change = percent_change(
        max_by("price_usd", TIME_COLUMN), min_by("price_before", TIME_COLUMN)
    )
    return (
        with_running_max(spikes, "coin_id", TIME_COLUMN, col("start"), "started_at")
        .groupBy("coin_id", "started_at")
        .agg(
            F.max(TIME_COLUMN).alias("ended_at"),
            count("*").alias("points"),
            F.max(volume).alias("peak_volume_usd"),
            F.max(volume / avg_volume).alias("peak_ratio"),
            price_change.alias("price_change_pct"),
        )
    )


def build_spike_cube(readings: DataFrame, global_daily: DataFrame) -> DataFrame:
    """Aggregate volume spikes by coin, month and market sentiment, with all subtotals.

    Pre-aggregates to the finest grain so the cube's 8x expansion applies to groups, not input rows.
    """
    pre_aggregated = (
        with_daily_context(with_volume_spikes(readings), global_daily)
        .groupBy(
            "coin_id",
            trunc(utc_date(TIME_COLUMN), "month").alias("month_start"),
            coalesce("market_sentiment", lit("Unknown")).alias("market_sentiment"),
        )
        .agg(
            count("*").alias("points"),
            count_if("is_volume_spike").alias("spikes"),
            F.sum(col("volume_usd").cast("double")).alias("volume"),
            count("volume_usd").alias("volumes"),
        )
        .withColumn("spiking_coin", when(col("spikes") > 0, col("coin_id")))
    )
    return pre_aggregated.cube("coin_id", "month_start", "market_sentiment").agg(
        F.sum("points").alias("points"),
        F.sum("spikes").alias("spikes"),
        count_distinct("spiking_coin").alias("spiking_coins"),
        (F.sum("spikes") / F.sum("points")).alias("spike_fraction"),
        try_divide(F.sum("volume"), F.sum("volumes")).alias("mean_volume_usd"),
    )
