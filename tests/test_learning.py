"""Test the ML models against NumPy references, holdout data and synthetic patterns."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    crc32,
    expr,
    lit,
    md5,
    timestamp_diff,
    when,
)

from candlewick.learning import queries
from candlewick.learning.bad_ticks import score_ticks
from candlewick.learning.forecasts import (
    forecast_volatility,
    predict_trending,
    get_backtest_report,
)
from candlewick.learning.regimes import label_regimes
from candlewick.learning.segments import FEATURE_COLUMNS, segment_coins
from candlewick.operators.slices import global_max
from candlewick.plans.computed import reusable
from candlewick.plans.gold import with_candle_returns
from candlewick.plans.silver import MARKET_SNAPSHOT, OHLC_HISTORY, TRENDING_COINS
from candlewick.session import create_local_dataframe, materialize
from candlewick.sources.dataset import Dataset
from candlewick.sources.feeds import CANDLES, MARKETS
from tests.builders import (
    timestamp_at,
    date_at,
    make_envelope,
    make_quote,
    write_export,
)
from tests.comparison import assert_rows_equal, run_sql_to_pandas


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def find_best_kmeans_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(200):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(20):
            centroids = compute_centroids(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_segments_have_low_kmeans_cost_and_match_nearest_centroid(spark, any_export):
    coins = (
        queries.coin_segments(spark, any_export)
        .toPandas()
        .set_index("coin_id")
        .sort_index()
    )
    quotes = run_sql_to_pandas(any_export, "silver_market_snapshot").set_index(
        "coin_id"
    )
    changes = quotes.price_change_pct_24h.groupby(level=0)
    expected_features = [
        np.log(quotes.market_cap_usd).groupby(level=0).mean(),
        np.log1p(changes.std()),
        (quotes.total_volume_24h_usd / quotes.market_cap_usd).groupby(level=0).mean(),
    ]
    features = coins[list(FEATURE_COLUMNS)].to_numpy()
    assert features == pytest.approx(
        pd.concat(expected_features, axis=1)[changes.count() >= 5].to_numpy()
    )

    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = coins.segment.to_numpy()
    distances = squared_distances(points, compute_centroids(points, labels))
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[
        np.arange(len(labels)), labels
    ].sum() <= 1.2 * find_best_kmeans_cost(points)


def test_segments_are_independent_of_input_partitioning(spark, data_dir):
    snapshot_df = reusable(spark, data_dir, MARKET_SNAPSHOT)
    assert_rows_equal(
        segment_coins(snapshot_df), segment_coins(snapshot_df.repartition(5))
    )


def test_identical_coins_have_one_factor_and_one_segment(spark, tmp_path):
    quotes = [
        make_quote(coin, n, price_change_percentage_24h=n / 3)
        for coin in "abc"
        for n in range(6)
    ]
    export_dir = write_export(tmp_path, {MARKETS: [make_envelope(quotes)]})
    assert_rows_equal(
        queries.return_factors(spark, export_dir).select(
            "factor", "explained_fraction"
        ),
        [(1, 1.0)] * 3,
    )
    assert_rows_equal(
        queries.coin_segments(spark, export_dir).select("segment"), [(0,)] * 3
    )


def test_volatility_forecast_covers_last_week_and_beats_naive_baseline(spark, data_dir):
    candles = run_sql_to_pandas(data_dir, "gold_ohlc_enriched")
    by_coin_date = candles.dropna(subset="daily_return_pct").groupby(
        ["coin_id", "ohlc_date"]
    )
    realised_vol = by_coin_date.daily_return_pct.apply(np.linalg.norm).to_dict()
    first_test_date = candles.ohlc_date.max() - timedelta(6)
    one_day = timedelta(1)
    expected = [
        (coin, date.date(), realised_vol[coin, date - one_day], value)
        for (coin, date), value in realised_vol.items()
        if date >= first_test_date and (coin, date - one_day) in realised_vol
    ]
    forecast_df = queries.volatility_forecast(spark, data_dir)
    assert_rows_equal(forecast_df.drop("predicted_volatility"), expected)

    pdf = forecast_df.toPandas()
    model_mae = (pdf.predicted_volatility - pdf.actual_volatility).abs().mean()
    assert (
        model_mae < 0.9 * (pdf.previous_volatility - pdf.actual_volatility).abs().mean()
    )
    assert get_backtest_report(forecast_df)["model_error"] == pytest.approx(model_mae)


def test_volatility_forecast_beats_naive_baseline_on_skewed_data(spark, data_dir):
    is_hot_key = crc32(col("source_file_path").cast("binary")) % 3 == 0
    bronze_df = Dataset(spark, data_dir).bronze(CANDLES)
    skewed_df = bronze_df.withColumn(
        "coin_id", when(is_hot_key, "hot").otherwise(col("coin_id"))
    )
    ohlc_df = materialize(OHLC_HISTORY.rows(skewed_df))
    report = get_backtest_report(
        forecast_volatility(
            with_candle_returns(ohlc_df), global_max(ohlc_df, "ohlc_date")
        )
    )
    assert report["model_error"] < report["repeat_error"]


def test_models_fit_with_ten_training_rows(spark):
    returns = np.random.default_rng(2).normal(size=18).tolist()
    rows = [
        ("a", date_at(n), return_pct, 5, 100) for n, return_pct in enumerate(returns)
    ]
    schema = "coin_id string, date date, move double, volume bigint, cap bigint"
    daily_df = create_local_dataframe(spark, rows, schema)
    returns_df = daily_df.selectExpr(
        "coin_id", "date AS ohlc_date", "move AS daily_return_pct"
    )
    snapshot_df = daily_df.where(col("date") > date_at(1)).toDF(
        "coin_id",
        "snapshot_date",
        "price_change_pct_24h",
        "total_volume_24h_usd",
        "market_cap_usd",
    )
    trending_df = daily_df.where("day(date) % 3 = 0").selectExpr(
        "coin_id", "date AS trend_run_date"
    )
    volatility_df = forecast_volatility(returns_df, lit(date_at(17)))
    for rows in (volatility_df, predict_trending(snapshot_df, trending_df)):
        assert get_backtest_report(rows)["training_rows"] == 10 and any(
            get_backtest_report(rows)["weights"].values()
        )


def test_volatility_forecast_has_no_target_leakage(spark):
    returns = np.random.default_rng(1).normal(size=40).tolist()

    def run_forecast(last_return):
        rows = [
            ("a", date_at(n), return_pct)
            for n, return_pct in enumerate([*returns, last_return])
        ]
        returns_df = create_local_dataframe(
            spark, rows, "coin_id string, ohlc_date date, daily_return_pct double"
        )
        return forecast_volatility(returns_df, lit(date_at(40))).drop(
            "actual_volatility"
        )

    assert_rows_equal(run_forecast(0.0), run_forecast(90.0))


def test_trending_prediction_meets_holdout_auc_without_label_leakage(spark, data_dir):
    snapshot_df = reusable(spark, data_dir, MARKET_SNAPSHOT)
    trending_df = reusable(spark, data_dir, TRENDING_COINS)
    trending_keys = {(row.coin_id, row.trend_run_date) for row in trending_df.collect()}
    latest_date = max(date for _, date in trending_keys)
    target_keys = [
        (row.coin_id, row.snapshot_date + timedelta(1)) for row in snapshot_df.collect()
    ]
    expected = [
        (*key, key in trending_keys)
        for key in target_keys
        if 0 <= (latest_date - key[1]).days < 5
    ]

    forecast_df = predict_trending(snapshot_df, trending_df)
    assert_rows_equal(forecast_df.drop("probability"), expected)
    pdf = forecast_df.toPandas()
    score_diffs = np.subtract.outer(
        *[pdf.probability[pdf.trended == label].to_numpy() for label in (True, False)]
    )
    assert get_backtest_report(forecast_df)["area_under_roc"] == pytest.approx(
        (np.sign(score_diffs).mean() + 1) / 2
    )
    assert get_backtest_report(forecast_df)["area_under_roc"] >= 0.6

    masked_id = when(col("trend_run_date") < latest_date, col("coin_id")).otherwise(
        md5("coin_id")
    )
    masked_forecast_df = predict_trending(
        snapshot_df, trending_df.withColumn("coin_id", masked_id)
    )
    assert_rows_equal(masked_forecast_df.drop("trended"), forecast_df.drop("trended"))


@pytest.mark.parametrize(
    ("query", "input_rows", "valid"),
    [
        (queries.volatility_forecast, None, "predicted_volatility BETWEEN 0 AND 1e300"),
        (queries.trending_prediction, None, "probability BETWEEN 0 AND 1"),
        (
            queries.volatility_regimes,
            "silver_ohlc_history",
            "regime IN ('calm', 'turbulent')",
        ),
        (
            queries.bad_tick_scores,
            "silver_hourly_timeseries",
            "score BETWEEN 0 AND 1e300",
        ),
    ],
)
def test_models_return_valid_output_on_edge_case_data(
    spark, odd_data_dir, query, input_rows, valid
):
    row_count, valid_count = (
        query(spark, odd_data_dir).agg(count("*"), count_if(expr(valid))).first()
    )
    assert row_count == valid_count > 0
    assert input_rows is None or row_count == len(
        run_sql_to_pandas(odd_data_dir, input_rows)
    )


def test_recovers_synthetic_regimes_and_labels_constant_volatility_calm(spark):
    noise = np.random.default_rng(8).standard_normal
    is_turbulent = np.arange(1200) // 150 % 3 == 2
    log_returns = {
        "switching": noise(1200) * np.where(is_turbulent, 0.03, 0.01),
        "quietly switching": noise(1200) * np.where(is_turbulent, 0.0003, 0.0001),
        "always wild": noise(1200) * 0.05,
        "pegged": np.zeros(1200),
    }
    closes_by_coin = {
        coin: np.exp(np.cumsum(returns)).tolist()
        for coin, returns in log_returns.items()
    } | {"dead": [0.0] * 2}
    rows = [
        (coin, timestamp_at(hours=4 * n), close)
        for coin, closes in closes_by_coin.items()
        for n, close in enumerate(closes)
    ]
    candles_df = create_local_dataframe(
        spark, rows, "coin_id string, ohlc_timestamp timestamp, close_price double"
    )

    labels = label_regimes(candles_df).orderBy("ohlc_timestamp").toPandas()
    assert len(labels) == len(rows)
    for coin, regimes in labels.groupby("coin_id").regime:
        expected = is_turbulent if "switching" in coin else False
        assert ((regimes == "turbulent") == expected).mean() > 0.93, coin


def test_flags_injected_bad_ticks_but_not_real_price_moves(spark):
    rng = np.random.default_rng(9)
    prices = np.exp(np.cumsum(rng.normal(0, 0.01, 600)))
    prices[300:] *= 0.5
    volumes = 1e6 * np.exp(rng.normal(0, 0.1, 600))
    volumes[400:420] *= 8
    error_multipliers = {50: 10, 120: 0.1, 200: 1.25, 201: 1.25, 500: 0.75}
    ticks = [
        (
            "a",
            timestamp_at(hours=n),
            price * error_multipliers.get(n, 1),
            None if n == 50 else int(price * 1e9),
            int(volume),
        )
        for n, (price, volume) in enumerate(zip(prices.tolist(), volumes))
    ] + [
        ("a", timestamp_at(days=-365), 99.0, 0, None),
        ("lone", timestamp_at(), 1.0, None, 0),
    ]
    scores_df = score_ticks(
        create_local_dataframe(
            spark,
            ticks,
            "coin_id string, hour_timestamp timestamp, price_usd double, market_cap_usd bigint, "
            "volume_usd bigint",
        ),
        create_local_dataframe(
            spark,
            [("a", timestamp_at(hours=0), prices[0] * 3, None)],
            "coin_id string, ohlc_timestamp timestamp, low_price double, high_price double",
        ),
    )
    assert scores_df.where("score >= 0").count() == len(ticks)
    hour_offset = timestamp_diff("HOUR", lit(timestamp_at()), "hour_timestamp")
    reason_by_hour = dict(
        scores_df.where("is_suspect").select(hour_offset, "reason").collect()
    )
    assert set(reason_by_hour) == {0, *error_multipliers}
    assert (reason_by_hour[0], reason_by_hour[50], reason_by_hour[500]) == (
        "outside_candle",
        "price_jump",
        "cap_mismatch",
    )
