"""Boundary tests for the audits, with hand-computed results. The invalid rows are synthetic."""

from datetime import datetime

from candlewick.audits import files, loads, series
from candlewick.plans.silver import OHLC_HISTORY
from candlewick.session import create_local_dataframe
from candlewick.sources.feeds import CANDLES, CHARTS, FEEDS, LOADED_AT, MARKETS
from candlewick.steps.cleaning import quote_times
from candlewick.steps.storage import stamped_trending
from tests.builders import (
    RESPONSES_SCHEMA,
    timestamp_at,
    bronze,
    make_candle,
    chart,
    to_local_naive,
    date_at,
    make_envelope,
    landing_files,
    make_quote,
    write_export,
)
from tests.comparison import assert_rows_equal

PRICES_SCHEMA = "coin_id string, hour_timestamp timestamp, price_usd double"


def test_call_is_recovered_only_when_retry_returns_valid_response(spark):
    attempts_by_coin = {
        "first": [(200, "[]"), (200, "[]")],
        "second": [(None, None), (200, "[1"), (200, "[1]")],
        "never": [(429, "[]"), (200, "")],
    }
    rows = [
        (0, "run", timestamp_at(), "ohlc", coin, *response, attempt)
        for coin, responses in attempts_by_coin.items()
        for attempt, response in enumerate(responses, 1)
    ]
    responses_df = create_local_dataframe(spark, rows, RESPONSES_SCHEMA)
    assert_rows_equal(
        files.summarize_call_outcomes(responses_df),
        [("ohlc", date_at(0), 3, 1, 1, 1, 7, 1)],
    )
    expected_run = (
        "run",
        to_local_naive(timestamp_at()),
        0,
        2,
        0,
        False,
        False,
        7,
        4,
        1,
    )
    assert_rows_equal(files.summarize_collector_runs(responses_df), [expected_run])


def test_quote_is_stale_after_one_hour_and_reloaded_files_are_deduplicated(spark):
    fresh, stale = (
        make_envelope(
            [make_quote("a")], ingestion_timestamp=timestamp_at(seconds=age).isoformat()
        )
        for age in (3600, 3601)
    )
    bronze_df = bronze(
        spark, MARKETS, [fresh, stale, stale, stale | {LOADED_AT: timestamp_at(9)}]
    )
    assert_rows_equal(
        series.find_stale_quotes(bronze_df),
        [("a", 2, 1, 3601, to_local_naive(timestamp_at(seconds=3601)))],
    )


def test_load_counts_only_new_readings_and_flags_late_arrivals(spark):
    hours_by_load = {0: [1, 5], 1: [5, 3, 3, 6], 2: []}
    rows = [
        make_envelope(
            chart([(timestamp_at(hours=hour), 1.0, 1) for hour in hours]), load, "a"
        )
        for load, hours in hours_by_load.items()
    ]
    result_df = loads.count_inserts_per_load(bronze(spark, CHARTS, rows)).drop(
        LOADED_AT
    )
    assert_rows_equal(
        result_df, [(2, 2, 0, 0, 0, 2), (3, 2, 1, 1, 2, 4), (0, 0, 0, 0, 4, 4)]
    )


def test_file_is_late_after_one_day_and_latency_uses_first_load(spark):
    ingestion_timestamps = [
        timestamp_at(-1).isoformat(),
        timestamp_at(-1, seconds=-1).isoformat(),
        "unreadable",
    ]
    rows = [
        make_envelope([], ingestion_timestamp=timestamp)
        for timestamp in ingestion_timestamps
    ]
    rows.append(rows[0] | {LOADED_AT: timestamp_at(5)})
    latency_df = loads.compute_load_latency({MARKETS: bronze(spark, MARKETS, rows)})
    assert_rows_equal(
        latency_df, [(MARKETS.table, date_at(0), 3, 1, 1, 1, 86_400.5, 86_401)]
    )


def test_completeness_is_checked_against_market_list_of_same_run(spark):
    rows_by_feed = {
        MARKETS: [
            make_envelope([make_quote("a"), make_quote("a"), make_quote("b"), None])
        ],
        CANDLES: [make_envelope([], coin="a"), make_envelope([], coin="stray")],
    }
    tables = {feed: bronze(spark, feed, rows_by_feed.get(feed, [])) for feed in FEEDS}
    assert_rows_equal(
        loads.check_collector_completeness(tables),
        [("run-0", 2, 1, 2, 1, True, False, False)],
    )


def test_reverted_candle_counts_as_restated(spark):
    rows = [
        make_envelope([make_candle(0, close), make_candle(4)], n, "a")
        for n, close in enumerate([1, 2, 1])
    ]
    restated_df = series.find_restated_candles(bronze(spark, CANDLES, rows))
    history_df = restated_df.select(
        "deliveries", "versions", "first_close", "last_close"
    )
    assert_rows_equal(history_df, [(3, 2, 1.0, 1.0)])


def test_shifted_array_is_misaligned_at_every_position(spark):
    aligned = chart([(timestamp_at(hours=hour), 1.0, 1) for hour in range(3)])
    shifted = aligned | {"market_caps": aligned["market_caps"][1:]}
    result_df = series.find_misaligned_charts(
        bronze(spark, CHARTS, [make_envelope(aligned), make_envelope(shifted)])
    )
    assert_rows_equal(
        result_df.drop("source_file_path", LOADED_AT, "coin_id"), [(3, 2, 3, 2, 2)]
    )


def test_gap_requires_full_clock_hour_without_readings(spark):
    rows = [
        ("a", timestamp_at(seconds=second), float(second))
        for second in (0, 7199, 10_800)
    ]
    expected_gap = (
        "a",
        to_local_naive(timestamp_at(hours=2)),
        to_local_naive(timestamp_at(hours=3)),
        1,
        7199.0,
        10_800.0,
    )
    assert_rows_equal(
        series.find_hourly_gaps(create_local_dataframe(spark, rows, PRICES_SCHEMA)),
        [expected_gap],
    )


def test_candle_interval_excludes_start_and_includes_end(spark):
    candles_df = OHLC_HISTORY.rows(
        bronze(spark, CANDLES, [make_envelope([make_candle(4, 100)], coin="a")])
    )
    points = {0: 1.0, 1: 101.0, 14_400: 98.0, 14_401: 1.0}
    prices_df = create_local_dataframe(
        spark,
        [("a", timestamp_at(seconds=n), p) for n, p in points.items()],
        PRICES_SCHEMA,
    )
    result_df = series.reconcile_prices_with_candles(prices_df, candles_df)
    assert_rows_equal(
        result_df.select("points", "min_price", "points_outside"), [(2, 98.0, 1)]
    )


def test_quote_joins_latest_chart_price_within_two_hours(spark):
    ages = {"early": -1, "same": 0, "border": 7200, "stale": 7201}
    quotes_df = create_local_dataframe(
        spark,
        [
            (coin, date_at(0), timestamp_at(hours=3, seconds=age), 150.0)
            for coin, age in ages.items()
        ],
        "coin_id string, snapshot_date date, snapshot_timestamp timestamp, "
        "current_price_usd double",
    )
    prices = [(coin, timestamp_at(hours=3), 100.0) for coin in ages] + [
        ("same", timestamp_at(hours=2), 1.0)
    ]
    result_df = series.reconcile_snapshots_with_chart(
        quotes_df, create_local_dataframe(spark, prices, PRICES_SCHEMA)
    )
    assert_rows_equal(
        result_df.select("coin_id", "difference_pct"),
        [("early", None), ("same", 50.0), ("border", 50.0), ("stale", None)],
    )


def test_unpivot_uses_first_daily_reading_and_currencies_from_both_totals(spark):
    def make_reading(timestamp, market_caps, volumes):
        updated_at = timestamp and int(timestamp.timestamp())
        data = {
            "updated_at": updated_at,
            "total_market_cap": market_caps,
            "total_volume": volumes,
        }
        return {"payload": {"data": data}}

    contents = {
        "global/a.json": make_reading(timestamp_at(hours=2), {"usd": 9}, {"usd": 9}),
        "global/b.json": make_reading(
            timestamp_at(hours=1), {"usd": 1, "eur": 2.5}, {"usd": 3, "chf": 4}
        ),
        "global/c.json": make_reading(timestamp_at(hours=1), {"usd": 8}, {"usd": 8}),
        "global/d.json": make_reading(timestamp_at(1), {"jpy": 5}, None),
        "global/e.json": make_reading(None, {"usd": 7}, {"usd": 7}),
    }
    first_day_rows = [
        (date_at(0), "usd", 1.0, 3.0),
        (date_at(0), "eur", 2.5, None),
        (date_at(0), "chf", None, 4.0),
    ]
    result_df = files.unpivot_totals_by_currency(landing_files(spark, contents))
    assert_rows_equal(result_df, [*first_day_rows, (date_at(1), "jpy", 5.0, None)])


def test_all_rows_in_run_share_one_processed_timestamp(spark, small_data_dir):
    before = datetime.now()
    timestamps_df = stamped_trending(spark, small_data_dir).select(
        "silver_processed_timestamp"
    )
    after = datetime.now()
    ((processed_at,),) = timestamps_df.distinct().collect()
    assert before <= processed_at <= after


def test_cleaning_step_keeps_raw_value_when_parsing_fails(spark, tmp_path):
    export_dir = write_export(
        tmp_path,
        {MARKETS: [make_envelope([make_quote("a", last_updated="2025-02-30")])]},
    )
    result_df = quote_times(spark, export_dir).select(
        "raw_last_updated", "snapshot_timestamp"
    )
    assert_rows_equal(result_df, [("2025-02-30", None)])
