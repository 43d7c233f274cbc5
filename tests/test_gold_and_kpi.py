import pytest

from candlewick.operators.backlog import find_pending_days_with_lookback
from candlewick.operators.merge import filter_new_keys
from candlewick.plans import gold, kpi
from candlewick.plans.silver import (
    GLOBAL_STATS,
    MARKET_SNAPSHOT,
    OHLC_HISTORY,
    TRENDING_COINS,
)
from candlewick.session import create_local_dataframe
from candlewick.sources.feeds import CANDLES, GLOBAL, MARKETS, TRENDING
from candlewick.sources.run_log import Run
from tests.builders import (
    timestamp_at,
    bronze,
    make_candle,
    make_envelope,
    make_quote,
    totals,
    make_trending_payload,
)
from tests.comparison import assert_rows_equal

MARKET_CAPS_IN_MILLIONS = [500, 300, 100, 50, 30, 10, 5, 3, 1, 0.5]
PRICE_CHANGE_PERCENTAGES = [10, 8, 6, 4, 2, 0.5, -1, -3, -5, -8]
TEN_COIN_QUOTES = [
    make_quote(coin, market_cap=cap * 1e6, price_change_percentage_24h=change)
    for coin, cap, change in zip(
        "abcdefghij", MARKET_CAPS_IN_MILLIONS, PRICE_CHANGE_PERCENTAGES
    )
]


def build_market_snapshot(spark, quotes):
    return MARKET_SNAPSHOT.rows(bronze(spark, MARKETS, [make_envelope(quotes)]))


def get_flagged_coin_ids(summary_df, flag_column):
    return "".join(
        sorted(row.coin_id for row in summary_df.filter(flag_column).collect())
    )


def test_top_five_flags_follow_rank_and_shares_sum_to_100(spark):
    summary_df = gold.daily_market_summary(
        build_market_snapshot(spark, TEN_COIN_QUOTES)
    )
    assert get_flagged_coin_ids(summary_df, "is_top5_gainer") == "abcde"
    assert get_flagged_coin_ids(summary_df, "is_top5_loser") == "fghij"
    shares = dict(summary_df.select("coin_id", "mkt_cap_share_pct").collect())
    assert sum(shares.values()) == pytest.approx(100)
    assert shares["a"] == pytest.approx(50.025, abs=1e-3)


def test_null_price_change_ranks_as_loser_unless_disabled(spark):
    snapshot_df = build_market_snapshot(spark, [*TEN_COIN_QUOTES, make_quote("z")])
    assert (
        get_flagged_coin_ids(gold.daily_market_summary(snapshot_df), "is_top5_loser")
        == "ghijz"
    )
    summary_df = gold.daily_market_summary(snapshot_df, unknown_change_loses=False)
    assert get_flagged_coin_ids(summary_df, "is_top5_loser") == "fghij"


def test_published_rows_are_unchanged_until_rebuild(spark, lake):
    target = gold.DAILY_MARKET_SUMMARY
    for quotes in (
        TEN_COIN_QUOTES,
        [make_quote("z", price_change_percentage_24h=99.0)],
        [],
    ):
        MARKET_SNAPSHOT.table(lake).append(build_market_snapshot(spark, quotes))
        table = target.update(lake, Run())
    assert get_flagged_coin_ids(table.read(), "is_top5_gainer") == "abcdez"
    merge_counts_df = lake.log.read("gold").select(
        "merge_rows_before", "merge_rows_inserted", "merge_rows_after"
    )
    assert_rows_equal(merge_counts_df, [(0, 10, 10), (10, 1, 11), (11, 0, 11)])
    assert (
        get_flagged_coin_ids(target.rebuild(lake, Run()).read(), "is_top5_gainer")
        == "abcdz"
    )


def test_incremental_run_matches_full_rebuild_for_new_candles(spark, lake):
    def append_candles(**days_by_coin):
        envelopes = [
            make_envelope(
                [make_candle(24 * n, close=abs(n) + 1.0) for n in days], coin=coin
            )
            for coin, days in days_by_coin.items()
        ]
        OHLC_HISTORY.table(lake).append(
            OHLC_HISTORY.rows(bronze(spark, CANDLES, envelopes))
        )

    target = gold.OHLC_ENRICHED
    append_candles(steady=range(100), dormant=[0, 1], patched=[10, 12], idle=range(50))
    published_df = target.update(lake, Run()).read()
    append_candles(steady=[100, -300], dormant=[400], patched=[11], new=[5])

    history_df = OHLC_HISTORY.table(lake).read()
    _, lookback_windows = find_pending_days_with_lookback(
        history_df, published_df, "coin_id", "ohlc_date", 30
    )
    expected_counts = [("steady", 32), ("dormant", 2), ("patched", 2), ("new", 1)]
    assert_rows_equal(
        lookback_windows.select(history_df, "ohlc_date").groupBy("coin_id").count(),
        expected_counts,
    )
    inserted_df = filter_new_keys(
        target.update(lake, Run()).read(), published_df, target.key
    )
    expected_df = filter_new_keys(
        gold.enrich_candles(history_df), published_df, target.key
    )
    assert_rows_equal(inserted_df.drop(target.audit_column), expected_df)


def test_incremental_run_flags_new_trending_coins_without_updating_published_rows(
    spark, lake
):
    for trending_coin, quoted_coin in [("a", "b"), ("b", "a")]:
        bronze_df = bronze(
            spark, TRENDING, [make_envelope(make_trending_payload(trending_coin))]
        )
        TRENDING_COINS.table(lake).append(TRENDING_COINS.rows(bronze_df))
        MARKET_SNAPSHOT.table(lake).append(
            build_market_snapshot(spark, [make_quote(quoted_coin)])
        )
        table = gold.TRENDING_ENRICHED.update(lake, Run())
    assert_rows_equal(
        table.read().select("coin_id", "is_also_top50"), [("a", False), ("b", True)]
    )


def test_trending_coin_top50_flag_requires_same_day_quote(spark):
    trending_df = TRENDING_COINS.rows(
        bronze(spark, TRENDING, [make_envelope(make_trending_payload("a", "b"))])
    )
    enriched_df = gold.enrich_trending(
        trending_df,
        build_market_snapshot(spark, [make_quote("a"), make_quote("b", days=1)]),
    )
    assert_rows_equal(
        enriched_df.select("coin_id", "is_also_top50"), [("a", True), ("b", False)]
    )


def test_volatility_requires_two_returns(spark):
    candles = [make_candle(0, 100), make_candle(4, 110), make_candle(8, 99)]
    history_df = OHLC_HISTORY.rows(
        bronze(spark, CANDLES, [make_envelope(candles, coin="a")])
    )
    rows = (
        kpi.with_volatility(gold.enrich_candles(history_df))
        .orderBy("ohlc_timestamp")
        .collect()
    )
    assert [row.daily_return_pct for row in rows] == [
        None,
        pytest.approx(10),
        pytest.approx(-10),
    ]
    assert [row.annualised_volatility_30d for row in rows] == [
        None,
        None,
        pytest.approx(270.1851),
    ]


@pytest.mark.parametrize("kind", ["bigint", "double"])
@pytest.mark.parametrize(
    ("volumes", "history_rows", "flags"),
    [
        ([1000] * 10 + [5000], 10, [False] * 10 + [True]),
        ([1000] * 10, 4, [False] * 10),
        ([1000, None], 168, [False, None]),
        ([None, 0, None], 168, [False] * 3),
    ],
)
def test_volume_spikes(spark, kind, volumes, history_rows, flags):
    readings_df = create_local_dataframe(
        spark,
        [
            ("a", timestamp_at(hours=hour), volume)
            for hour, volume in enumerate(volumes)
        ],
        f"coin_id string, hour_timestamp timestamp, volume_usd {kind}",
    )
    spikes_df = kpi.with_volume_spikes(readings_df, history_rows).orderBy(
        "hour_timestamp"
    )
    assert [row.is_volume_spike for row in spikes_df.collect()] == flags


@pytest.mark.parametrize(("market_days", "expected_count"), [([1, 2], 2), ([], None)])
def test_market_overview_uses_latest_snapshot_and_global_stats(
    spark, market_days, expected_count
):
    readings = [
        make_envelope(totals(days=n, active_cryptocurrencies=n)) for n in market_days
    ]
    global_daily_df = gold.global_daily(
        GLOBAL_STATS.rows(bronze(spark, GLOBAL, readings))
    )
    summary_df = gold.daily_market_summary(
        build_market_snapshot(spark, [make_quote("gone"), make_quote("a", days=5)])
    )
    overview_df = kpi.market_overview(summary_df, global_daily_df)
    assert overview_df.select("coin_id", "active_cryptos").collect() == [
        ("a", expected_count)
    ]
