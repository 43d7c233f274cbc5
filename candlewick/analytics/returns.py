"""Daily return analytics: trailing returns, correlations, market beta and peg detection.

Each coin has one quote per date, so per-coin window partitions are bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    date_sub,
    datediff,
    first,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    sequence,
    size,
    stddev_pop,
    struct,
    transform,
    try_divide,
    unix_date,
    var_pop,
    when,
    zeroifnull,
)

from candlewick.analytics.market import DATE, get_top_coins_by_market_cap
from candlewick.functions.measures import percent_change
from candlewick.operators.lookups import broadcast_if_small
from candlewick.operators.ranking import with_rank
from candlewick.operators.similarity import find_cosine_pairs
from candlewick.operators.slices import filter_latest, global_max
from candlewick.plans.landing import TOP_N_COINS
from candlewick.session import materialize, repartition_across_cores

PRICE_CHANGE_COLUMN = "price_change_pct_24h"
RETURN_PERIODS_DAYS = (1, 7, 30)
MIN_OVERLAP_DAYS = 5

# Change vectors cover the latest date and the preceding 30 days, with outliers clipped.
VECTOR_WINDOW_DAYS = 31
CLIP_PCT = 50.0
COMOVEMENT_SIMILARITY_THRESHOLD = 0.95
MIN_COMOVEMENT_CHANGES = 7

# A pegged coin may deviate from its median price by more than the tolerance on at most 1 day in 10.
PEG_TOLERANCE_PCT = 0.5
DAYS_PER_PEG_BREAK = 10


def price_at_day_offset(offset_days: int) -> Column:
    """Return the coin's price exactly `offset_days` calendar days later, or earlier if negative."""
    offset_window = (
        Window.partitionBy("coin_id")
        .orderBy("day")
        .rangeBetween(offset_days, offset_days)
    )
    return first("current_price_usd").over(offset_window)


def with_day_number(snapshot: DataFrame) -> DataFrame:
    """Add the `day` column that `price_at_day_offset` orders by, so all offsets share one sort."""
    return snapshot.withColumn("day", unix_date(DATE))


def compute_trailing_returns(snapshot: DataFrame) -> DataFrame:
    """Compute trailing 1-, 7- and 30-day returns and rank coins by 7-day return within each date."""
    price = col("current_price_usd")
    returns = with_day_number(snapshot).select(
        "coin_id",
        DATE,
        *[
            percent_change(price, price_at_day_offset(-n)).alias(f"return_{n}d_pct")
            for n in RETURN_PERIODS_DAYS
        ],
    )
    ranked = with_rank(materialize(returns), [DATE], "return_7d_pct", "rank_7d")
    return ranked.withColumn(
        "rank_7d", when(col("return_7d_pct").isNotNull(), col("rank_7d"))
    )


def _is_non_constant(*columns: Column) -> Column:
    """Return an aggregate expression that is true if none of `columns` is constant.

    Compares min and max because floating-point error can give a constant column non-zero variance.
    """
    return least(lit(True), *[F.min(column) < F.max(column) for column in columns])


def _safe_correlation(x: Column, y: Column) -> Column:
    return when(
        _is_non_constant(x, y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def compute_top_coin_correlations(
    snapshot: DataFrame, n: int = TOP_N_COINS
) -> DataFrame:
    """Correlate each coin's daily changes with those of the latest date's top `n` coins by market cap.

    Quotes are repartitioned by coin before the join, so the `n`-fold fan-out is aggregated
    within each partition and never shuffled.
    """
    changes = snapshot.select("coin_id", DATE, PRICE_CHANGE_COLUMN).dropna()
    top_coins = get_top_coins_by_market_cap(filter_latest(snapshot, DATE), n).select(
        "coin_id"
    )
    top_coin_changes = changes.join(broadcast(top_coins), "coin_id").toDF(
        "leader_id", DATE, "leader"
    )
    # Order each pair by id so the correlation between two top coins is exactly symmetric.
    is_canonical_order = col("coin_id") < col("leader_id")
    x = when(is_canonical_order, col(PRICE_CHANGE_COLUMN)).otherwise(col("leader"))
    y = when(is_canonical_order, col("leader")).otherwise(col(PRICE_CHANGE_COLUMN))
    return (
        repartition_across_cores(changes, "coin_id")
        .sortWithinPartitions("coin_id", DATE)
        .join(broadcast_if_small(top_coin_changes), DATE)
        .filter(col("coin_id") != col("leader_id"))
        .groupBy("coin_id", "leader_id")
        .agg(
            count("*").alias("shared_days"),
            _safe_correlation(x, y).alias("correlation"),
        )
        .filter(col("shared_days") >= MIN_OVERLAP_DAYS)
    )


def compute_market_betas(snapshot: DataFrame, global_stats: DataFrame) -> DataFrame:
    """Fit an ordinary least squares regression of each coin's daily change on the market's."""
    x = col("market_cap_change_pct_24h")
    y = col(PRICE_CHANGE_COLUMN)
    market_changes = global_stats.select(col("stats_date").alias(DATE), x)
    slope = when(_is_non_constant(x), try_divide(covar_pop(x, y), var_pop(x)))
    return (
        snapshot.join(broadcast_if_small(market_changes), DATE)
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("coin_id")
        .agg(
            count("*").alias("days"),
            slope.alias("beta"),
            (avg(y) - slope * avg(x)).alias("alpha_pct"),
            (_safe_correlation(x, y) ** 2).alias("r_squared"),
        )
        .filter(col("days") >= MIN_OVERLAP_DAYS)
    )


def build_change_vectors(snapshot: DataFrame) -> DataFrame:
    """Build a `vector` of clipped daily changes for each recently quoted coin.

    Elements are ordered oldest first, and missing values are filled with 0.
    """
    start_date = date_sub(global_max(snapshot, DATE), VECTOR_WINDOW_DAYS - 1)
    clipped = greatest(
        least(zeroifnull(PRICE_CHANGE_COLUMN), lit(CLIP_PCT)), lit(-CLIP_PCT)
    )
    entries = snapshot.filter(col(DATE) >= start_date).select(
        "coin_id", struct(datediff(DATE, start_date), clipped).alias("entry")
    )
    day_offsets = sequence(lit(0), lit(VECTOR_WINDOW_DAYS - 1))
    return (
        entries.groupBy("coin_id")
        .agg(map_from_entries(collect_list("entry")).alias("changes"))
        .select(
            "coin_id",
            transform(day_offsets, lambda day: zeroifnull(col("changes")[day])).alias(
                "vector"
            ),
        )
    )


def find_comoving_pairs(snapshot: DataFrame) -> DataFrame:
    """Find coin pairs whose recent daily changes have high cosine similarity, such as wrapped tokens."""
    nonzero_count = size(array_remove("vector", 0.0))
    vectors = (
        build_change_vectors(snapshot)
        .filter(nonzero_count >= MIN_COMOVEMENT_CHANGES)
        .toDF("id", "vector")
    )
    pairs = find_cosine_pairs(
        vectors, VECTOR_WINDOW_DAYS, COMOVEMENT_SIMILARITY_THRESHOLD
    )
    return pairs.toDF("coin_a", "coin_b", "similarity")


def detect_pegged_coins(snapshot: DataFrame) -> DataFrame:
    """Return coins that stay near their median price on nearly all days, with deviation statistics."""
    price = col("current_price_usd")
    deviation = F.abs(percent_change(price, col("peg_usd")))
    is_off_peg = deviation > PEG_TOLERANCE_PCT
    return (
        snapshot.withColumn(
            "peg_usd", median(price).over(Window.partitionBy("coin_id"))
        )
        .groupBy("coin_id")
        .agg(
            F.max("peg_usd").alias("peg_usd"),
            count("*").alias("days"),
            count_if(is_off_peg).alias("days_off_peg"),
            F.max(deviation).alias("worst_deviation_pct"),
            F.max(when(is_off_peg, col(DATE))).alias("last_off_peg"),
        )
        .filter(col("days") >= greatest("days_off_peg", lit(1)) * DAYS_PER_PEG_BREAK)
    )
