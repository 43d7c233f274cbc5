"""Leaderboard and forward returns for coins trending in search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    unix_date,
)

from candlewick.analytics.market import DATE
from candlewick.analytics.returns import price_at_day_offset, with_day_number
from candlewick.functions.measures import percent_change
from candlewick.operators.lookups import flag_members, prevent_broadcast
from candlewick.operators.ranking import (
    exact_median,
    build_value_distribution,
    count_rows_where,
)

HORIZON_DAYS = (1, 3, 7)


def build_leaderboard(trending: DataFrame) -> DataFrame:
    """Compute each coin's trending day count, best position and longest streak of consecutive days."""
    date_column = "trend_run_date"
    streak_id = unix_date(date_column) - row_number().over(
        Window.partitionBy("coin_id").orderBy(date_column)
    )
    streaks = (
        trending.withColumn("streak", streak_id)
        .groupBy("coin_id", "streak")
        .agg(
            count("*").alias("days"),
            count_if("is_also_top50").alias("tracked"),
            F.min("trend_position").alias("position"),
            F.min(date_column).alias("start"),
            F.max(date_column).alias("end"),
        )
    )
    return streaks.groupBy("coin_id").agg(
        F.sum("days").alias("days_trending"),
        F.sum("tracked").alias("days_tracked"),
        F.min("position").alias("best_position"),
        F.min("start").alias("first_date"),
        F.max("end").alias("last_date"),
        F.max("days").alias("longest_streak_days"),
        min_by("start", struct(-col("days"), "start")).alias("streak_start"),
    )


def compute_forward_returns(
    snapshot: DataFrame, trending: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compute forward return statistics per horizon for trending and non-trending days."""
    price = col("current_price_usd")
    return_pct = col("return_pct")
    returns_by_horizon = create_map(
        *[
            expr
            for n in horizons
            for expr in (lit(n), percent_change(price_at_day_offset(n), price))
        ]
    )
    forward_returns = with_day_number(snapshot).select(
        "coin_id", DATE, returns_by_horizon.alias("returns")
    )
    trending_days = prevent_broadcast(
        trending.withColumnRenamed("trend_run_date", DATE)
    )
    observations = (
        flag_members(forward_returns, trending_days, ["coin_id", DATE], "was_trending")
        .select("was_trending", explode("returns").alias("horizon_days", "return_pct"))
        .filter(return_pct.isNotNull())
    )
    group_keys = ["horizon_days", "was_trending"]
    row_count = F.sum("ties")
    return (
        build_value_distribution(observations, group_keys, "return_pct")
        .groupBy(*group_keys)
        .agg(
            row_count.alias("observations"),
            (F.sum(return_pct * col("ties")) / row_count).alias("mean_return_pct"),
            exact_median("return_pct").alias("median_return_pct"),
            (count_rows_where(return_pct > 0) / row_count).alias("rising_fraction"),
        )
    )
