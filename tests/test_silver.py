import pytest
from pyspark.sql.functions import expr

from candlewick.operators.quality import DropRateError, QualityError
from candlewick.plain_sql import inline_dependencies
from candlewick.plans import silver
from candlewick.plans.flatten import flatten_chart, flatten_global
from candlewick.plans.replays import silver_restart
from candlewick.plans.silver import (
    MARKET_SNAPSHOT,
    OHLC_HISTORY,
    LoadCounts,
    SilverLoad,
)
from candlewick.sources.feeds import CANDLES, CHARTS, GLOBAL, MARKETS
from candlewick.sources.lake import Lake
from candlewick.sources.run_log import Run
from tests.builders import (
    timestamp_at,
    bronze,
    make_candle,
    chart,
    to_local_naive,
    make_envelope,
    make_quote,
    totals,
    write_export,
)
from tests.comparison import assert_rows_equal, connect_duckdb


def load_candles(spark, lake, envelopes):
    load = SilverLoad(lake, OHLC_HISTORY, Run())
    load.run(bronze(spark, CANDLES, envelopes))
    return load.funnel


def test_quote_load_normalises_fields_and_adds_audit_columns(spark, lake):
    bronze_df = bronze(
        spark,
        MARKETS,
        [make_envelope([make_quote("x", symbol="abç", market_cap=2.7)], load=1)],
    )
    (row,) = (
        SilverLoad(lake, MARKET_SNAPSHOT, Run("own", timestamp_at(9)))
        .run(bronze_df)
        .read()
        .collect()
    )
    assert (row.coin_id, row.symbol, row.market_cap_usd, row.total_volume_24h_usd) == (
        "x",
        "ABÇ",
        2,
        0,
    )
    assert (row.pipeline_run_id, row.silver_processed_timestamp) == (
        "run-1",
        to_local_naive(timestamp_at(9)),
    )


def test_quote_validation_boundary_cases(spark):
    quotes = [
        make_quote("at limit", price_change_percentage_24h=10000.0),
        make_quote("beyond", price_change_percentage_24h=10000.01),
        make_quote("unknown change", market_cap_rank=20000),
        make_quote("cap below one", market_cap=0.9),
        None,
    ]
    valid_df = MARKET_SNAPSHOT.kept(bronze(spark, MARKETS, [make_envelope(quotes)]))
    assert_rows_equal(valid_df.select("coin_id"), [("at limit",), ("unknown change",)])


def test_candle_validation_boundary_cases(spark):
    candles = [[0, 0, 2, 1, 5], [0, 1, 1, 2, 1], [0, 1, None, 2, 1], [0, 1, 1], None]
    valid_df = OHLC_HISTORY.kept(
        bronze(spark, CANDLES, [make_envelope(candles, coin="a")])
    )
    assert_rows_equal(valid_df.select("position"), [(0,), (2,)])


def test_chart_arrays_are_zipped_per_file_and_truncated_to_shortest(spark):
    first, second = (
        chart([(timestamp_at(hours=n), value, value) for n in range(3)])
        for value in (1, 2)
    )
    payloads = [
        first,
        {**second, "market_caps": second["market_caps"][:2]},
        {**first, "prices": None},
    ]
    flattened_df = flatten_chart(
        bronze(spark, CHARTS, [make_envelope(p, coin="a") for p in payloads])
    )
    assert_rows_equal(
        flattened_df.select("price_usd", "volume_usd"), [(1.0, 1)] * 3 + [(2.0, 2)] * 2
    )


def test_flatten_global_accepts_map_typed_currency_fields(spark):
    bronze_df = bronze(spark, GLOBAL, [make_envelope(totals())])
    map_payload = bronze_df["payload"].withField(
        "data.total_market_cap", expr("map('usd', 9D)")
    )
    assert (
        flatten_global(bronze_df.withColumn("payload", map_payload))
        .first()
        .total_market_cap_usd
        == 9
    )


def test_incremental_loads_match_full_load(spark, lake):
    envelopes = [
        make_envelope(
            [make_candle(0, 2), make_candle(4, 2)],
            load=1,
            coin="a",
            source_file_path="b",
        ),
        make_envelope(
            [make_candle(0, -1), make_candle(0, 3), make_candle(0, 4)],
            load=1,
            coin="a",
            source_file_path="a",
        ),
        make_envelope([make_candle(4, 5), make_candle(-9000, 6)], load=2, coin="a"),
    ]
    assert load_candles(spark, lake, envelopes[:2]) == LoadCounts(2, 5, 4, 2, 0, 2, 2)
    assert load_candles(spark, lake, envelopes) == LoadCounts(1, 2, 2, 2, 2, 3, 1)
    assert load_candles(spark, lake, envelopes) == LoadCounts(0, 0, 0, 0, 3, 3, 0)

    silver_df = OHLC_HISTORY.table(lake).read().drop("silver_processed_timestamp")
    assert_rows_equal(silver_df.select("close_price"), [(2.0,), (3.0,), (6.0,)])
    assert_rows_equal(
        silver_df, OHLC_HISTORY.rows(bronze(spark, CANDLES, envelopes[::-1]))
    )
    assert lake.cursors.get(CANDLES.table) == timestamp_at(2)


def test_load_with_empty_payloads_advances_cursor(spark, lake):
    load_candles(spark, lake, [make_envelope(None, load=3, coin="a")])
    assert lake.cursors.get(CANDLES.table) == timestamp_at(3)


def test_failed_quality_check_writes_only_run_log(spark, lake):
    with pytest.raises(DropRateError):
        load_candles(spark, lake, [make_envelope([make_candle(0), None], coin="a")])
    assert not OHLC_HISTORY.table(lake).exists() and not lake.cursors.table.exists()
    log_df = lake.log.read("silver").select(
        "status", "rows_from_bronze", "rows_after_dedup"
    )
    assert log_df.collect() == [("FAILED", 2, 1)]


def test_missing_columns_raise_quality_error(spark, lake):
    bronze_df = bronze(spark, CANDLES, []).drop("payload", "coin_id")
    with pytest.raises(QualityError, match="coin_id, payload"):
        SilverLoad(lake, OHLC_HISTORY, Run()).run(bronze_df)


def test_restart_reprocesses_batch_idempotently(spark, small_data_dir):
    sql = """-- uses: envelopes, candle_winners, cursors
        SELECT
            count(*) FILTER (bronze_loaded_at <= processed_until),
            count(*) FILTER (bronze_loaded_at > processed_until),
            (SELECT count(*) FROM candle_winners WHERE bronze_loaded_at <= processed_until),
            (SELECT count(*) FROM candle_winners),
            max(bronze_loaded_at) FILTER (bronze_loaded_at <= processed_until),
            max(bronze_loaded_at)
        FROM envelopes JOIN cursors USING (source_table)
        WHERE source_table = 'ohlc_raw'
        GROUP BY processed_until"""
    (
        (
            initial_envelopes,
            new_envelopes,
            initial_rows,
            total_rows,
            initial_cursor,
            final_cursor,
        ),
    ) = (
        connect_duckdb(small_data_dir).sql(inline_dependencies(sql)).fetchall()
    )
    assert silver_restart(spark, small_data_dir).collect() == [
        (1, initial_envelopes, initial_rows, initial_rows, initial_cursor),
        (2, new_envelopes, total_rows - initial_rows, total_rows, initial_cursor),
        (3, new_envelopes, 0, total_rows, final_cursor),
        (4, 0, 0, total_rows, final_cursor),
    ]


def test_replay_reports_runs_that_fail_quality_check(spark, tmp_path):
    export_dir = write_export(
        tmp_path, {CANDLES: [make_envelope([None, make_candle(0)], coin="a")]}
    )
    expected = [(1, 0, 0, 0, None), *[(run, 1, 0, 0, None) for run in (2, 3, 4)]]
    assert silver_restart(spark, export_dir).collect() == expected


def test_load_bounds_input_partition_size(spark, lake, tmp_path, monkeypatch):
    session = spark.newSession()
    bronze_dir = str(tmp_path / "envelopes")
    partition_counts = []
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    # Make each of the eight small files count as 4 MB when Spark plans input partitions.
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    envelopes = [make_envelope([make_candle(4 * n, 1)], coin="a") for n in range(8)]
    bronze(session, CANDLES, envelopes).write.option("maxRecordsPerFile", 1).parquet(
        bronze_dir
    )
    original_materialize = silver.materialize

    def materialize_spy(deduplicated_df):
        partition_counts.append(session.read.parquet(bronze_dir).rdd.getNumPartitions())
        return original_materialize(deduplicated_df)

    monkeypatch.setattr(silver, "materialize", materialize_spy)
    load = SilverLoad(Lake(session, lake.root), OHLC_HISTORY, Run())
    table = load.run(session.read.parquet(bronze_dir))
    assert partition_counts == [4] and table.row_count() == 8
    assert session.read.parquet(bronze_dir).rdd.getNumPartitions() == 1
