"""Market-wide daily metrics computed from the market snapshot.

Each date has a row for every coin, so a full date is never sorted in a single task. Unpartitioned
windows are only applied to results with one row per date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lead,
    least,
    lit,
    product,
    row_number,
    when,
    zeroifnull,
)

from candlewick.functions.conversions import widen_for_sum, utc_date
from candlewick.functions.measures import percent_of
from candlewick.operators.lookups import broadcast_if_small
from candlewick.operators.merge import union_by_name
from candlewick.operators.ranking import (
    daily_totals,
    exact_median,
    build_value_distribution,
    count_rows_where,
    top_n_per_group,
)
from candlewick.plans.landing import TOP_N_COINS

DATE = "snapshot_date"
INDEX_BASE_VALUE = 100
# With a 10% weight limit per coin, at most this many coins can be capped.
MAX_CAPPED_COINS = 10


def get_top_coins_by_market_cap(snapshot: DataFrame, n: int = TOP_N_COINS) -> DataFrame:
    """Return the top `n` coins by market cap for each date, ranked in `universe_rank`."""
    return top_n_per_group(
        snapshot, [DATE], [desc("market_cap_usd"), "coin_id"], n, "universe_rank"
    )


def get_trading_days(snapshot: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates, each with a sequential `day_number` and its `next_date`."""
    date_window = Window.orderBy(DATE)
    return (
        snapshot.select(DATE)
        .distinct()
        .withColumns(
            {
                "day_number": row_number().over(date_window),
                "next_date": lead(DATE).over(date_window),
            }
        )
    )


def compute_universe_coverage(
    universe: DataFrame, candles: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count candles and hourly readings per date and coin from `get_top_coins_by_market_cap`.

    Rows outside the universe are filtered out before any shuffle, and duplicates are counted once.
    """
    join_keys = [DATE, "coin_id"]
    timestamps = union_by_name(
        [
            candles.select(
                "coin_id", "ohlc_timestamp", utc_date("ohlc_timestamp").alias(DATE)
            ),
            readings.select(
                "coin_id", "hour_timestamp", utc_date("hour_timestamp").alias(DATE)
            ),
        ]
    )
    ranked = broadcast_if_small(
        universe.select(*join_keys, "universe_rank", "market_cap_usd")
    )
    counts = (
        timestamps.join(ranked, join_keys, "left_semi")
        .distinct()
        .groupBy(*join_keys)
        .agg(
            count("ohlc_timestamp").alias("candles"),
            count("hour_timestamp").alias("hourly_points"),
        )
    )
    return ranked.join(counts, join_keys, "left").fillna(
        0, ["candles", "hourly_points"]
    )


def find_universe_changes(snapshot: DataFrame, n: int = TOP_N_COINS) -> DataFrame:
    """Return the coins that "entered" or "left" the top `n` between consecutive trading days.

    An entry signals that a coin's history should be backfilled; after an exit, its per-coin
    feeds stop receiving data.
    """
    trading_days = get_trading_days(snapshot)
    universe = get_top_coins_by_market_cap(snapshot, n).join(trading_days, DATE)
    current = universe.filter(col("day_number") > 1).select(
        DATE, "coin_id", "universe_rank"
    )
    previous = universe.filter(col("next_date").isNotNull()).select(
        col("next_date").alias(DATE),
        "coin_id",
        col("universe_rank").alias("previous_rank"),
    )
    is_entry = col("previous_rank").isNull()
    is_exit = col("universe_rank").isNull()
    return (
        current.join(previous, [DATE, "coin_id"], "full")
        .filter(is_entry | is_exit)
        .withColumn("move", when(is_entry, "entered").otherwise("left"))
    )


def compute_market_breadth(snapshot: DataFrame, global_daily: DataFrame) -> DataFrame:
    """Compute daily gainer and loser counts and the advance-decline line, with market sentiment."""
    change = col("price_change_pct_24h")
    daily_breadth = (
        build_value_distribution(snapshot, [DATE], "price_change_pct_24h")
        .groupBy(DATE)
        .agg(
            count_rows_where(change > 0).alias("gainers"),
            count_rows_where(change < 0).alias("losers"),
            count_rows_where(zeroifnull(change) == 0).alias("flat"),
            exact_median("price_change_pct_24h").alias("median_change_pct"),
        )
    )
    advance_decline = F.sum(col("gainers") - col("losers")).over(Window.orderBy(DATE))
    sentiment = global_daily.select(col("stats_date").alias(DATE), "market_sentiment")
    return daily_breadth.withColumn("advance_decline_line", advance_decline).join(
        sentiment, DATE, "left"
    )


def compute_market_concentration(snapshot: DataFrame) -> DataFrame:
    """Compute daily market cap concentration: top-10 share, Herfindahl index and coins to reach 90%."""
    market_cap = col("cap")
    total_cap = col("group_sum")
    tie_count = col("ties")
    market_caps = snapshot.select(DATE, widen_for_sum("market_cap_usd").alias("cap"))
    share = percent_of(market_cap.cast("double"), total_cap.cast("double"))
    coins_in_top_ten = least(tie_count, greatest(10 - col("rows_before"), lit(0)))
    # Scale by 10 so the 90% threshold is evaluated exactly, using integer arithmetic.
    threshold_gap = total_cap * 9 - col("sum_before") * 10
    coins_needed = call_function("div", threshold_gap - 1, market_cap * 10) + 1
    reaches_threshold = (threshold_gap > 0) & (
        threshold_gap <= market_cap * tie_count * 10
    )
    daily_metrics = (
        build_value_distribution(market_caps, [DATE], "cap", descending=True)
        .groupBy(DATE)
        .agg(
            F.sum(tie_count).alias("coins"),
            F.max(total_cap.cast("double")).alias("tracked_cap_usd"),
            F.sum(share * coins_in_top_ten).alias("top10_share_pct"),
            F.sum(share * share * tie_count).alias("herfindahl_index"),
            F.min(when(reaches_threshold, col("rows_before") + coins_needed)).alias(
                "coins_for_90_pct"
            ),
        )
    )
    largest = get_top_coins_by_market_cap(snapshot, 1).select(
        DATE, col("coin_id").alias("largest_coin_id")
    )
    return daily_metrics.join(largest, DATE).select(
        DATE,
        "coins",
        "tracked_cap_usd",
        "largest_coin_id",
        "top10_share_pct",
        "herfindahl_index",
        "coins_for_90_pct",
    )


def compute_chain_linked_index(snapshot: DataFrame, n: int = TOP_N_COINS) -> DataFrame:
    """Compute a chain-linked price index of the top `n` coins, rebalanced daily by market cap.

    Each link only includes coins quoted on both dates, so entries and exits do not affect the level.
    """
    trading_days = get_trading_days(snapshot)
    constituents = (
        get_top_coins_by_market_cap(snapshot, n)
        .join(trading_days, DATE)
        .select(
            col("next_date").alias(DATE),
            "coin_id",
            col("current_price_usd").alias("bought_at"),
            col("market_cap_usd").cast("double").alias("weight"),
        )
    )
    price_ratio = col("current_price_usd") / col("bought_at")
    daily_growth = (
        snapshot.join(broadcast_if_small(constituents), [DATE, "coin_id"], "left")
        .groupBy(DATE)
        .agg(
            count("weight").alias("members"),
            coalesce(
                F.sum(price_ratio * col("weight")) / F.sum("weight"), lit(1.0)
            ).alias("growth_factor"),
        )
    )
    index_level = INDEX_BASE_VALUE * product("growth_factor").over(Window.orderBy(DATE))
    return daily_growth.withColumn("index_level", index_level)


def compute_capped_weights(
    snapshot: DataFrame, max_capped_coins: int = MAX_CAPPED_COINS
) -> DataFrame:
    """Compute market cap weights, limited to `100 / max_capped_coins` percent per coin.

    Iteratively capping weights and redistributing the excess converges to the k largest coins
    at the limit and the rest scaled to fill the remainder. Each k implies a scale factor, and
    the correct one is the maximum, so no iteration is needed.
    """
    market_cap = col("market_cap_usd")
    weight_limit = 100 / least(col("members"), lit(max_capped_coins))
    cumulative_cap = F.sum(widen_for_sum(market_cap)).over(
        Window.partitionBy(DATE).orderBy("universe_rank")
    )
    uncapped_total = (col("total") - cumulative_cap + market_cap).cast("double")
    scale_factors = (
        get_top_coins_by_market_cap(snapshot, max_capped_coins)
        .join(daily_totals(snapshot, DATE, "market_cap_usd"), DATE)
        .withColumn(
            "scale", (100 - (col("universe_rank") - 1) * weight_limit) / uncapped_total
        )
        .groupBy(
            DATE,
            weight_limit.alias("limit"),
            col("total").cast("double").alias("total"),
        )
        .agg(F.max("scale").alias("scale"))
    )
    return snapshot.join(broadcast_if_small(scale_factors), DATE).select(
        DATE,
        "coin_id",
        (market_cap * (100 / col("total"))).alias("raw_weight_pct"),
        least(col("limit"), market_cap * col("scale")).alias("weight_pct"),
    )
