"""Test edge cases of the market reports against hand-calculated results."""

import pytest

from candlewick.analytics import candles, listings, market, readings, returns, trending
from candlewick.session import create_local_dataframe
from tests.builders import timestamp_at, to_local_naive, date_at
from tests.comparison import assert_rows_equal

QUOTES_SCHEMA = "coin_id string, snapshot_date date"
CANDLES_SCHEMA = "coin_id string, ohlc_timestamp timestamp"
READINGS_SCHEMA = (
    "coin_id string, hour_timestamp timestamp, price_usd double, market_cap_usd bigint, "
    "volume_usd bigint"
)


def make_daily_quotes(spark, column_ddl, **values_by_coin):
    """Build daily quotes with one extra column; a value of `...` omits the row for that day."""
    rows = [
        (coin, date_at(day), value)
        for coin, values in values_by_coin.items()
        for day, value in enumerate(values)
        if value is not ...
    ]
    return create_local_dataframe(spark, rows, f"{QUOTES_SCHEMA}, {column_ddl}")


def make_market_cap_quotes(spark, market_caps):
    rows = [(f"coin-{i:02d}", date_at(0), cap) for i, cap in enumerate(market_caps)]
    return create_local_dataframe(
        spark, rows, "coin_id string, snapshot_date date, market_cap_usd bigint"
    )


@pytest.mark.parametrize(
    ("caps", "coins_needed"),
    [
        ([7] * 10, 9),
        ([9 * 10**17, 10**17], 1),
        ([9 * 10**17 - 1, 10**17], 2),
        ([2**62] * 40, 36),
    ],
)
def test_market_concentration_90_pct_threshold_is_exact(spark, caps, coins_needed):
    assert (
        market.compute_market_concentration(make_market_cap_quotes(spark, caps))
        .first()
        .coins_for_90_pct
        == coins_needed
    )


@pytest.mark.parametrize(
    ("caps", "weights"),
    [
        ([1000, 50, *[1] * 16], [10, 10, *[5] * 16]),
        ([5, 1, 1, 1], [25] * 4),
        ([1] * 20, [5] * 20),
    ],
)
def test_capped_weights_redistribute_excess_weight(spark, caps, weights):
    rows = (
        market.compute_capped_weights(make_market_cap_quotes(spark, caps))
        .orderBy("coin_id")
        .collect()
    )
    assert [row.weight_pct for row in rows] == pytest.approx(weights)


def test_constituent_changes_do_not_affect_index_level(spark):
    quotes = [
        ("a", date_at(0), 1.0, 9),
        ("b", date_at(0), 1.0, 1),
        ("a", date_at(3), 2.0, 1),
        ("c", date_at(3), 50.0, 9),
    ]
    snapshot_df = create_local_dataframe(
        spark,
        [*quotes, ("d", date_at(4), 7.0, 1)],
        "coin_id string, snapshot_date date, current_price_usd double, market_cap_usd bigint",
    )
    expected = [
        (date_at(0), 0, 1.0, 100.0),
        (date_at(3), 1, 2.0, 200.0),
        (date_at(4), 0, 1.0, 200.0),
    ]
    assert_rows_equal(market.compute_chain_linked_index(snapshot_df), expected)


def test_alias_groups_are_transitive_and_ignore_blank_names(spark):
    names = [
        ("c", "Old"),
        ("b", " old "),
        ("b", "New"),
        ("a", "NEW"),
        ("x", " "),
        ("y", ""),
        ("z", "old\t"),
    ]
    groups_df = listings.find_alias_groups(
        create_local_dataframe(spark, names, "coin_id string, name string")
    )
    assert_rows_equal(
        groups_df,
        [*[(coin, "a", 3) for coin in "abc"], *[(coin, coin, 1) for coin in "xyz"]],
    )


@pytest.mark.parametrize(
    ("returns", "expected"),
    [
        ([-9.0, -3.0, *[1.0] * 18], (20, -9.0, -9.0, -9.0)),
        ([-9.0, -3.0, *[1.0] * 19], (21, -3.0, -6.0, -9.0)),
        ([-9.0, *[0.0] * 59], (60, 0.0, -3.0, -9.0)),
    ],
)
def test_tail_risk_uses_worst_5_pct_of_returns_rounded_up(spark, returns, expected):
    returns_df = create_local_dataframe(
        spark, [("a", r) for r in returns], "coin_id string, daily_return_pct double"
    )
    assert_rows_equal(candles.compute_tail_risk(returns_df), [("a", *expected)])


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    prices_by_coin = {"falls": [4.0, 4.0, 2.0, 4.0, 8.0, 4.0, 6.0], "rises": [1.0, 2.0]}
    rows = [
        (coin, timestamp_at(n), price)
        for coin, prices in prices_by_coin.items()
        for n, price in enumerate(prices)
    ]
    prices_df = create_local_dataframe(
        spark, rows, "coin_id string, hour_timestamp timestamp, price_usd double"
    )
    expected_drawdown = (
        "falls",
        -50.0,
        *[to_local_naive(timestamp_at(n)) for n in (0, 2, 3)],
        -25.0,
    )
    assert_rows_equal(
        readings.compute_max_drawdowns(prices_df),
        [expected_drawdown, ("rises", 0.0, None, None, None, 0.0)],
    )


def test_universe_changes_compare_consecutive_trading_days(spark):
    market_caps_df = make_daily_quotes(
        spark, "market_cap_usd bigint", a=[9, ..., 9], b=[5, ..., 1], c=[5, ..., 2]
    )
    assert_rows_equal(
        market.find_universe_changes(market_caps_df, n=2),
        [(date_at(2), "b", None, 2, "left"), (date_at(2), "c", 2, None, "entered")],
    )


def test_peg_detection_tolerates_one_depegged_day_in_ten(spark):
    prices_df = make_daily_quotes(
        spark,
        "current_price_usd double",
        held=[200.0] * 8 + [201.0, 150.0],
        broken=[200.0] * 17 + [150.0] * 2,
        young=[200.0] * 9,
    )
    assert_rows_equal(
        returns.detect_pegged_coins(prices_df),
        [("held", 200.0, 10, 1, 25.0, date_at(9))],
    )


def test_bollinger_bands_require_full_window(spark):
    rows = [("a", timestamp_at(n), close) for n, close in enumerate([9.0, 11.0, 11.0])]
    bands_df = candles.compute_bollinger_bands(
        create_local_dataframe(spark, rows, f"{CANDLES_SCHEMA}, close_price double"), 2
    )
    assert_rows_equal(
        bands_df.select("lower_band", "middle_band", "upper_band", "band_width_pct"),
        [(None,) * 4, (8.0, 10.0, 12.0, 40.0), (11.0, 11.0, 11.0, 0.0)],
    )


def test_beta_requires_five_overlapping_days_and_fit_is_null_for_constant_returns(
    spark,
):
    market_returns = [0.0, 1.0, -2.0, 3.0, 4.0]
    stats = [(date_at(day), r) for day, r in enumerate(market_returns)]
    changes_df = make_daily_quotes(
        spark,
        "price_change_pct_24h double",
        double=[1 + 2 * r for r in market_returns],
        flat=[0.5] * 5,
        gappy=[None, *market_returns[1:]],
    )
    stats = create_local_dataframe(
        spark, stats, "stats_date date, market_cap_change_pct_24h double"
    )
    expected = [("double", 5, 2.0, 1.0, 1.0), ("flat", 5, 0.0, 0.5, None)]
    assert_rows_equal(returns.compute_market_betas(changes_df, stats), expected)


def test_correlations_are_computed_only_against_latest_top_coins(spark):
    daily_returns = [0.0, 1.0, -2.0, 3.0, 4.0]
    changes_df = make_daily_quotes(
        spark,
        "price_change_pct_24h double",
        leader=daily_returns,
        mirror=[-r for r in daily_returns],
        flat=[0.1] * 5,
        young=[..., *daily_returns[1:]],
    ).selectExpr("*", "if(coin_id = 'leader', 2, 1) AS market_cap_usd")
    expected = [("mirror", "leader", 5, -1.0), ("flat", "leader", 5, None)]
    assert_rows_equal(returns.compute_top_coin_correlations(changes_df, n=1), expected)


def test_trailing_returns_require_quote_on_exact_lookback_date(spark):
    prices_df = make_daily_quotes(
        spark,
        "current_price_usd double",
        a=[2.0, *[...] * 6, 3.0],
        b=[..., *[1.0] * 6, 4.0],
    )
    latest_df = returns.compute_trailing_returns(prices_df).filter(
        f"snapshot_date = '{date_at(7)}'"
    )
    expected = [("a", None, 50.0, 1), ("b", 300.0, None, None)]
    assert_rows_equal(
        latest_df.select("coin_id", "return_1d_pct", "return_7d_pct", "rank_7d"),
        expected,
    )


def test_null_changes_count_as_flat_but_are_excluded_from_median(spark):
    changes_df = make_daily_quotes(
        spark, "price_change_pct_24h double", a=[1.0, -1.0], b=[4.0, 0.0], c=[None]
    )
    sentiment_df = create_local_dataframe(
        spark, [(date_at(0), "Bullish")], "stats_date date, market_sentiment string"
    )
    expected = [
        (date_at(0), 2, 0, 1, 2.5, 2, "Bullish"),
        (date_at(1), 0, 1, 1, -0.5, 1, None),
    ]
    assert_rows_equal(market.compute_market_breadth(changes_df, sentiment_df), expected)


def test_hourly_resampling_forward_fills_at_most_one_day(spark):
    rows = [
        ("a", timestamp_at(), 1.0, 1, 1),
        ("a", timestamp_at(hours=30, seconds=-1), 2.0, 1, 1),
    ]
    rows += [("a", timestamp_at(hours=30, seconds=1), 3.0, 1, 1)]
    resampled_df = readings.resample_hourly(
        create_local_dataframe(spark, rows, READINGS_SCHEMA)
    )
    expected = [
        (to_local_naive(timestamp_at(hours=n)), 1.0, 3600 * n) for n in range(25)
    ]
    expected += [(to_local_naive(timestamp_at(hours=30)), 2.0, 1)]
    assert_rows_equal(
        resampled_df.select("grid_hour", "price_usd", "age_seconds"), expected
    )


def make_readings_with_spikes(spark):
    volumes = [10] * 9 + [110, 130, None, 150]
    rows = [
        ("a", timestamp_at(hours=n), float(n), 1, volume)
        for n, volume in enumerate(volumes)
    ]
    return create_local_dataframe(spark, rows, READINGS_SCHEMA)


def test_null_volume_ends_spike_episode(spark):
    hour_9, hour_10, hour_12 = (
        to_local_naive(timestamp_at(hours=n)) for n in (9, 10, 12)
    )
    expected = [("a", hour_9, hour_10, 2, 130, 5.5, 25.0)]
    expected += [("a", hour_12, hour_12, 1, 150, 3.75, 100 / 11)]
    assert_rows_equal(
        readings.find_spike_episodes(make_readings_with_spikes(spark)), expected
    )


def test_cube_subtotals_are_identical_for_single_group(spark):
    stats_schema = (
        "stats_date date, total_market_cap_usd double, btc_dominance_pct double"
    )
    empty_stats_df = create_local_dataframe(
        spark, [], f"{stats_schema}, market_sentiment string"
    )
    expected = [
        (coin, month, sentiment, 13, 3, 1, 3 / 13, 40.0)
        for coin in ("a", None)
        for month in (date_at(0), None)
        for sentiment in ("Unknown", None)
    ]
    assert_rows_equal(
        readings.build_spike_cube(make_readings_with_spikes(spark), empty_stats_df),
        expected,
    )


def test_near_equal_moving_averages_neither_trigger_nor_mask_crossover(spark):
    short_averages = [101.0, 99.995, 101.0, 100.0, 99.0, 100.02]
    rows = [
        ("a", timestamp_at(n), 1.0, short_avg, 100.0)
        for n, short_avg in enumerate(short_averages)
    ]
    price_schema = "close_price double, rolling_7day_avg_close double, rolling_30day_avg_close double"
    crossovers_df = candles.find_ma_crossovers(
        create_local_dataframe(spark, rows, f"{CANDLES_SCHEMA}, {price_schema}")
    )
    expected = [
        (to_local_naive(timestamp_at(4)), "down"),
        (to_local_naive(timestamp_at(5)), "up"),
    ]
    assert_rows_equal(crossovers_df.select("ohlc_timestamp", "direction"), expected)


def make_flat_candles(spark, closes_by_day):
    rows = [
        ("a", timestamp_at(n), date_at(n), *[close] * 4)
        for n, close in closes_by_day.items()
    ]
    price_schema = (
        "open_price double, high_price double, low_price double, close_price double"
    )
    return create_local_dataframe(
        spark, rows, f"{CANDLES_SCHEMA}, ohlc_date date, {price_schema}"
    )


def test_weekly_rollup_starts_on_monday_across_month_boundary(spark):
    rollup_df = candles.rollup_candles(
        make_flat_candles(spark, {-2: 1.0, -1: 5.0, 0: 3.0})
    ).filter("grain != 'day'")
    assert_rows_equal(
        rollup_df.drop("coin_id"),
        [
            ("week", date_at(-8), 1.0, 1.0, 1.0, 1.0, 1),
            ("week", date_at(-1), 5.0, 5.0, 3.0, 3.0, 2),
            ("month", date_at(-31), 1.0, 5.0, 1.0, 5.0, 2),
            ("month", date_at(0), 3.0, 3.0, 3.0, 3.0, 1),
        ],
    )


def test_daily_return_is_null_after_missing_day(spark):
    volatility_df = candles.compute_daily_volatility(
        make_flat_candles(spark, {0: 100.0, 1: 110.0, 3: 50.0, 4: 45.0})
    )
    assert_rows_equal(
        volatility_df.select("return_pct", "returns_30d", "annualised_volatility"),
        [
            (None, 0, None),
            (10.0, 1, None),
            (None, 1, None),
            (-10.0, 2, (200 * 365) ** 0.5),
        ],
    )


def test_gap_ends_listing_period_only_when_other_coins_were_quoted(spark):
    prices_df = make_daily_quotes(
        spark,
        "current_price_usd double",
        a=[1.0, ..., 2.0, ..., 3.0],
        b=[..., ..., ..., 7.0],
    )
    periods_df = listings.compute_listing_periods(
        prices_df.selectExpr("*", "1 AS market_cap_rank")
    ).drop("best_rank")
    assert_rows_equal(
        periods_df.filter("coin_id = 'a'"),
        [
            ("a", date_at(0), date_at(2), 2, 1.0, 2.0, False),
            ("a", date_at(4), date_at(4), 1, 3.0, 3.0, True),
        ],
    )


def test_reverted_name_creates_new_version_and_null_name_is_ignored(spark):
    names_df = make_daily_quotes(
        spark, "name string", a=["x", None, "x", "y", "x"]
    ).selectExpr("*", "'S' symbol")
    assert_rows_equal(
        listings.name_versions(names_df).select(
            "version", "name", "valid_from", "valid_to"
        ),
        [
            (1, "x", date_at(0), date_at(3)),
            (2, "y", date_at(3), date_at(4)),
            (3, "x", date_at(4), None),
        ],
    )


def test_leaderboard_picks_earliest_of_tied_streaks(spark):
    trending_df = make_daily_quotes(
        spark, "trend_position int", a=[5, ..., 4, 2, ..., 3, 3]
    ).selectExpr(
        "*", "snapshot_date AS trend_run_date", "trend_position < 4 AS is_also_top50"
    )
    assert_rows_equal(
        trending.build_leaderboard(trending_df),
        [("a", 5, 3, 2, date_at(0), date_at(6), 2, date_at(2))],
    )


def test_forward_returns_are_grouped_by_trending_status_on_start_date(spark):
    prices_df = make_daily_quotes(
        spark, "current_price_usd double", a=[1.0, 2.0, 1.0, 1.0]
    )
    trending_df = create_local_dataframe(
        spark, [("a", date_at(0))], "coin_id string, trend_run_date date"
    )
    expected = [(1, True, 1, 100.0, 100.0, 1.0), (1, False, 2, -25.0, -25.0, 0.0)]
    assert_rows_equal(
        trending.compute_forward_returns(prices_df, trending_df, [1]), expected
    )
