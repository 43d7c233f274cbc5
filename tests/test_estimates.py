"""Test recursive and approximate reports against exact results computed in pandas."""

import numpy as np
import pandas as pd
import pytest

from candlewick.analytics import queries
from candlewick.analytics.candles import compute_momentum_indicators
from candlewick.session import create_local_dataframe
from tests.builders import timestamp_at, to_local_naive
from tests.comparison import assert_rows_equal, run_sql_to_pandas


def compute_expected_indicators(closes):
    """Yield the 12-period EMA, 26-period EMA and 14-period RSI for each close in order."""
    fast_ema = slow_ema = prev_close = closes[0]
    avg_gain = avg_loss = None
    yield fast_ema, slow_ema, None
    for close in closes[1:]:
        fast_ema += (close - fast_ema) * 2 / 13
        slow_ema += (close - slow_ema) * 2 / 27
        gain = max(close - prev_close, 0)
        loss = max(prev_close - close, 0)
        avg_gain, avg_loss = (
            (gain, loss)
            if avg_gain is None
            else ((13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14)
        )
        prev_close = close
        yield fast_ema, slow_ema, (
            100 * avg_gain / (avg_gain + avg_loss) if avg_gain + avg_loss else None
        )


def test_momentum_matches_recurrence_across_many_blocks(spark):
    random_walk = np.exp(
        np.cumsum(np.random.default_rng(4).normal(0, 0.05, 6000))
    ).tolist()
    closes_by_coin = {
        "walk": random_walk,
        "moved long ago": [1.0, 3.0, 2.0, *[2.0] * 5000],
        "outlier": [1e15, 0.0, *[1e-6] * 2000],
        "pegged": [1.0] * 5,
        "lone": [0.0],
    }
    rows = [
        (coin, timestamp_at(hours=n), close)
        for coin, closes in closes_by_coin.items()
        for n, close in enumerate(closes)
    ]
    expected = [
        (coin, to_local_naive(timestamp_at(hours=n)), *indicators)
        for coin, closes in closes_by_coin.items()
        for n, indicators in enumerate(compute_expected_indicators(closes))
    ]
    candles_df = create_local_dataframe(
        spark, rows, "coin_id string, ohlc_timestamp timestamp, close_price double"
    )
    assert_rows_equal(compute_momentum_indicators(candles_df), expected)


def test_rsi_is_stable_across_15000_flat_candles(spark):
    rows = [
        ("a", timestamp_at(seconds=60 * n), close)
        for n, close in enumerate([1.0, 2.0, *[1.0] * 15_001])
    ]
    candles_df = create_local_dataframe(
        spark, rows, "coin_id string, ohlc_timestamp timestamp, close_price double"
    )
    counts_df = compute_momentum_indicators(candles_df).groupBy("rsi_14").count()
    assert_rows_equal(counts_df, [(None, 1), (100.0, 1), (100 * 13 / 14, 15_001)])


def test_momentum_covers_every_candle(spark, any_export):
    candles_pdf = run_sql_to_pandas(any_export, "silver_ohlc_history").sort_values(
        "ohlc_timestamp"
    )
    expected = [
        (coin, timestamp.to_pydatetime(), *indicators)
        for coin, coin_pdf in candles_pdf.groupby("coin_id")
        for timestamp, indicators in zip(
            coin_pdf.ohlc_timestamp,
            compute_expected_indicators(coin_pdf.close_price.tolist()),
        )
    ]
    assert_rows_equal(queries.momentum_indicators(spark, any_export), expected)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)
