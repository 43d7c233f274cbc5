"""Coin listing periods, name history and alias groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    row_number,
    struct,
    trim,
    zeroifnull,
)

from candlewick.analytics.market import DATE, get_trading_days
from candlewick.operators.components import connected_components
from candlewick.operators.lookups import broadcast_if_small, prevent_broadcast
from candlewick.plans.derived import DerivedTable
from candlewick.plans.silver import MARKET_SNAPSHOT
from candlewick.session import materialize


def compute_listing_periods(snapshot: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which a coin was tracked.

    Dates with no quotes for any coin do not count as gaps.
    """
    # Gaps and islands: day_number minus the coin's row number is constant within a period.
    period_id = col("day_number") - row_number().over(
        Window.partitionBy("coin_id").orderBy(DATE)
    )
    return (
        snapshot.join(broadcast_if_small(get_trading_days(snapshot)), DATE)
        .withColumn("spell", period_id)
        .groupBy("coin_id", "spell")
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            count("*").alias("days"),
            F.min("market_cap_rank").alias("best_rank"),
            min_by("current_price_usd", DATE).alias("entry_price_usd"),
            max_by("current_price_usd", DATE).alias("exit_price_usd"),
            bool_or(col("next_date").isNull()).alias("is_current"),
        )
        .drop("spell")
    )


def name_versions(snapshot: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's name and symbol, with an exclusive `valid_to`."""
    attributes = struct("name", "symbol")
    coin_window = Window.partitionBy("coin_id").orderBy(DATE)
    valid_to = lead(DATE).over(coin_window)
    return (
        snapshot.dropna(subset=["name", "symbol"])
        .withColumn("is_new", ~attributes.eqNullSafe(lag(attributes).over(coin_window)))
        .filter("is_new")
        .select(
            "coin_id",
            row_number().over(coin_window).alias("version"),
            "name",
            "symbol",
            col(DATE).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


COIN_NAME_HISTORY = DerivedTable(
    layer="gold",
    name="coin_name_history",
    inputs=(MARKET_SNAPSHOT,),
    derive=name_versions,
)


def find_alias_groups(snapshot: DataFrame) -> DataFrame:
    """Group coin ids into connected components by shared name, after trimming and lowercasing.

    Each id is linked only to the smallest id with the same name, so the edge count grows
    linearly rather than quadratically with the number of coins sharing a name.
    """
    normalised_name = nullif(lower(trim("name")), lit(""))
    names = materialize(
        snapshot.select("coin_id", normalised_name.alias("name")).distinct()
    )
    min_id_by_name = broadcast_if_small(
        names.groupBy("name").agg(F.min("coin_id").alias("namesake"))
    )
    components = connected_components(
        names.join(min_id_by_name, "name").select("coin_id", "namesake")
    )
    alias_counts = broadcast_if_small(
        components.groupBy(col("root").alias("group_id")).count()
    )
    return (
        names.select("coin_id")
        .distinct()
        .join(
            prevent_broadcast(components.withColumnRenamed("node", "coin_id")),
            "coin_id",
            "left",
        )
        .withColumn("group_id", coalesce("root", "coin_id"))
        .join(alias_counts, "group_id", "left")
        .select("coin_id", "group_id", (zeroifnull("count") + 1).alias("group_size"))
    )
