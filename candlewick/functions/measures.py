"""Row-level market metrics and labels. Nulls propagate through the numeric metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

DAYS_PER_YEAR = 365
SPIKE_MULTIPLIER = 2


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as an uncapped percentage of `total`, or null unless `total` is positive."""
    return when(total > 0, part / total * 100)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from `base` to `value`, or null unless `base` is positive."""
    return percent_of(value - base, base)


def annualise_volatility(
    stddev: Column, periods_per_year: float = DAYS_PER_YEAR
) -> Column:
    """Annualise the standard deviation of per-period returns. Crypto trades 365 days a year."""
    return stddev * math.sqrt(periods_per_year)


def candle_metrics(
    open_: Column, high: Column, low: Column, close: Column
) -> dict[str, Column]:
    """Return the body, range and direction of a candle. A flat candle is not bullish."""
    return {
        "candle_body": F.abs(close - open_),
        "candle_range": high - low,
        "is_bullish": close > open_,
    }


def dominance_split(btc_pct: Column, eth_pct: Column) -> dict[str, Column]:
    """Return altcoin dominance and combined BTC and ETH dominance, as percentages."""
    return {
        "altcoin_dominance_pct": 100 - btc_pct - eth_pct,
        "btc_eth_combined_pct": btc_pct + eth_pct,
    }


def is_spike(
    volume: Column, avg_volume: Column, multiplier: float = SPIKE_MULTIPLIER
) -> Column:
    """Check whether `volume` exceeds `multiplier` times its average; false unless that is positive."""
    return when(avg_volume > 0, volume > avg_volume * multiplier).otherwise(False)


def market_sentiment(change: Column) -> Column:
    """Label a positive change as bullish, and a negative, zero or null change as bearish."""
    return when(change > 0, "Bullish").otherwise("Bearish")


def move_category(change: Column) -> Column:
    """Label a coin as a gainer, loser or flat by its price change. A null change is flat."""
    return when(change > 0, "Gainer").when(change < 0, "Loser").otherwise("Flat")


def mover_badge(is_gainer: Column, is_loser: Column) -> Column:
    """Return a top mover's dashboard badge. Gainer takes precedence if both flags are set."""
    return when(is_gainer, "Top 5 Gainer").when(is_loser, "Top 5 Loser")
