"""Technical indicators and risk metrics computed from OHLC candle history."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    stddev_pop,
    stddev_samp,
    struct,
    trunc,
    unix_date,
    when,
)

from candlewick.functions.measures import (
    annualise_volatility,
    percent_change,
    percent_of,
)
from candlewick.operators.ranking import build_value_distribution
from candlewick.operators.series import (
    apply_series_window,
    with_previous_value,
    with_running_max,
)
from candlewick.operators.smoothing import (
    ExponentialAverage,
    with_row_index,
    with_exponential_averages,
)
from candlewick.plans.gold import MOVING_AVERAGE_DAYS
from candlewick.session import materialize

TIME_COLUMN = "ohlc_timestamp"
VOLATILITY_WINDOW_DAYS = 30
# The short and long moving averages are treated as equal when their ratio is within these bounds.
LEVEL_LOW, LEVEL_HIGH = 0.9999, 1.0001
# The tail of a 95% value at risk (VaR) is the worst 1/20 of the observations.
VAR_TAIL_DIVISOR = 20
BOLLINGER_WINDOW_SIZE = 20
BOLLINGER_NUM_STDDEV = 2
EMA_SPANS = (12, 26)
RSI_PERIOD = 14


def _ohlc_aggregations(time_column: str) -> list[Column]:
    return [
        min_by("open_price", time_column).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", time_column).alias("close_price"),
    ]


def rollup_candles(candles: DataFrame) -> DataFrame:
    """Aggregate candles to daily grain, then roll those up to weekly and monthly grain."""
    daily_candles = candles.groupBy("coin_id", "ohlc_date").agg(
        *_ohlc_aggregations(TIME_COLUMN), count("*").alias("candles")
    )
    period_starts = map_from_arrays(
        lit(["day", "week", "month"]),
        array("ohlc_date", trunc("ohlc_date", "week"), trunc("ohlc_date", "month")),
    )
    return (
        daily_candles.select("*", explode(period_starts).alias("grain", "period_start"))
        .groupBy("coin_id", "grain", "period_start")
        .agg(*_ohlc_aggregations("ohlc_date"), F.sum("candles").alias("candles"))
    )


def compute_daily_volatility(candles: DataFrame) -> DataFrame:
    """Compute annualised volatility over a rolling window of 30 calendar days.

    Returns are based on daily closes, so results are comparable across candle intervals.
    """
    coin_window = Window.partitionBy("coin_id").orderBy("day")
    previous_close = first("close_price").over(coin_window.rangeBetween(-1, -1))
    rolling_window = coin_window.rangeBetween(1 - VOLATILITY_WINDOW_DAYS, 0)
    return (
        candles.groupBy("coin_id", "ohlc_date")
        .agg(max_by("close_price", TIME_COLUMN).alias("close_price"))
        .withColumn("day", unix_date("ohlc_date"))
        .withColumn("return_pct", percent_change(col("close_price"), previous_close))
        .select(
            "coin_id",
            "ohlc_date",
            "close_price",
            "return_pct",
            count("return_pct").over(rolling_window).alias("returns_30d"),
            annualise_volatility(stddev_samp("return_pct").over(rolling_window)).alias(
                "annualised_volatility"
            ),
        )
    )


def find_ma_crossovers(enriched_candles: DataFrame) -> DataFrame:
    """Return the candles where the 7-day moving average crosses the 30-day moving average."""
    short_ma, long_ma = map(col, MOVING_AVERAGE_DAYS)
    direction = when(short_ma > long_ma * LEVEL_HIGH, "up").when(
        short_ma < long_ma * LEVEL_LOW, "down"
    )
    signals = enriched_candles.select(
        "coin_id",
        TIME_COLUMN,
        direction.alias("direction"),
        "close_price",
        short_ma,
        long_ma,
    )
    non_null_signals = materialize(signals.filter(col("direction").isNotNull()))
    return (
        with_previous_value(
            non_null_signals, "coin_id", TIME_COLUMN, "direction", "before"
        )
        .filter(col("direction") != col("before"))
        .drop("before")
    )


def compute_bollinger_bands(
    candles: DataFrame, window_size: int = BOLLINGER_WINDOW_SIZE
) -> DataFrame:
    """Compute Bollinger Bands two standard deviations above and below the rolling mean close.

    The bands are null until the window contains `window_size` rows.
    """

    def add_rolling_stats(chunk: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(1 - window_size, 0)
        middle_band = when(
            count("*").over(frame) == window_size, avg("close_price").over(frame)
        )
        stddev = stddev_pop("close_price").over(frame)
        return chunk.withColumns(
            {"middle_band": middle_band, "reach": stddev * BOLLINGER_NUM_STDDEV}
        )

    closes = candles.select("coin_id", TIME_COLUMN, "close_price")
    middle_band = col("middle_band")
    band_offset = col("reach")
    return apply_series_window(
        closes, "coin_id", TIME_COLUMN, add_rolling_stats, window_size - 1
    ).select(
        *closes.columns,
        (middle_band - band_offset).alias("lower_band"),
        middle_band,
        (middle_band + band_offset).alias("upper_band"),
        percent_of(2 * band_offset, middle_band).alias("band_width_pct"),
    )


def compute_tail_risk(returns: DataFrame) -> DataFrame:
    """Compute each coin's historical 95% VaR and expected shortfall over its full return history."""
    return_pct = col("daily_return_pct")
    tail_size = ceil(col("group_rows") / VAR_TAIL_DIVISOR)
    rows_in_tail = least(col("ties"), tail_size - col("rows_before"))
    tail_mean = F.sum(return_pct * rows_in_tail) / F.sum(rows_in_tail)
    non_null_returns = returns.filter(return_pct.isNotNull())
    return (
        build_value_distribution(
            non_null_returns,
            ["coin_id"],
            "daily_return_pct",
            head_fraction=1 / VAR_TAIL_DIVISOR,
        )
        .filter(rows_in_tail > 0)
        .groupBy("coin_id")
        .agg(
            F.max("group_rows").alias("observations"),
            F.max(return_pct).alias("var_95_pct"),
            # Clamp to [min, max] so floating-point error cannot shift the mean of identical values.
            least(greatest(tail_mean, F.min(return_pct)), F.max(return_pct)).alias(
                "shortfall_95_pct"
            ),
            F.min(return_pct).alias("worst_return_pct"),
        )
    )


def compute_momentum_indicators(candles: DataFrame) -> DataFrame:
    """Compute exponential moving averages and the relative strength index (RSI) for each coin.

    While the close is unchanged, average gain and loss decay at the same rate and eventually
    underflow. RSI is constant over such a run, so it is forward-filled from the last price change.
    """
    close = col("close_price")
    price_change = col("close_price") - col("previous_close")
    emas = {
        f"ema_{span}": ExponentialAverage(close, 2 / (span + 1)) for span in EMA_SPANS
    }
    rsi_averages = {
        "gain": ExponentialAverage(
            greatest(price_change, lit(0.0)), 1 / RSI_PERIOD, start=1
        ),
        "loss": ExponentialAverage(
            greatest(-price_change, lit(0.0)), 1 / RSI_PERIOD, start=1
        ),
    }
    closes = candles.select("coin_id", TIME_COLUMN, close)
    indexed = materialize(
        with_row_index(closes, "coin_id", TIME_COLUMN, "close_price", "previous_close")
    )
    rsi = percent_of(col("gain"), col("gain") + col("loss"))
    rsi_at_change = when(
        price_change != 0, struct("row_index", rsi.alias("rsi"))
    ).alias("at_move")
    smoothed = with_exponential_averages(indexed, "coin_id", emas | rsi_averages)
    indicators = materialize(
        smoothed.select("coin_id", TIME_COLUMN, *emas, rsi_at_change)
    )
    return with_running_max(
        indicators, "coin_id", TIME_COLUMN, col("at_move"), "last_move"
    ).select(
        "coin_id", TIME_COLUMN, *emas, col("last_move.rsi").alias(f"rsi_{RSI_PERIOD}")
    )
