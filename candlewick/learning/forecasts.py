"""Next-day forecasts, trained on historical data and backtested on the most recent days.

Feature windows end on the day before the target date. They run over one row per coin and date,
so window partition size is bounded by the number of dates.
"""

import json
import math
from itertools import product
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    exp,
    expm1,
    first,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    unix_date,
    zeroifnull,
)

from candlewick.functions.conversions import as_double
from candlewick.learning.linear import LinearModel, fit_linear_model
from candlewick.operators.slices import global_max
from candlewick.session import run_in_parallel, materialize

VOLATILITY_TEST_DAYS = 7
VOLATILITY_LOOKBACK_DAYS = (3, 7, 30)
# A day with this many candles is measured reliably enough to need only half the correction.
MIN_RELIABLE_CANDLES = 100
TRENDING_TEST_DAYS = 5
TRENDING_LOOKBACK_DAYS = (1, 7, 90)
# Regularisation keeps the fit well defined with constant features or few training examples.
RIDGE_REG_PARAM = 1e-3
# Hyperparameter grid for the validation week: feature sets and shrinkage factors for the correction.
VOLATILITY_FEATURE_SETS = (
    ("gap_3d", "gap_7d", "gap_30d", "coverage"),
    ("gap_30d",),
    ("gap_7d",),
)
SHRINKAGE_FACTORS = (1.0, 0.75, 0.5, 0.25, 0.1)
_REPORT_METADATA_KEY = "backtest"


def get_backtest_report(forecasts: DataFrame) -> dict[str, Any] | None:
    """Return the model parameters and test metrics stored in the schema metadata, if any."""
    json_reports = [
        field.metadata[_REPORT_METADATA_KEY]
        for field in forecasts.schema
        if _REPORT_METADATA_KEY in field.metadata
    ]
    return json.loads(json_reports[0]) if json_reports else None


def _with_backtest_report(forecasts: DataFrame, **report: Any) -> DataFrame:
    return forecasts.withMetadata(
        forecasts.columns[-1], {_REPORT_METADATA_KEY: json.dumps(report)}
    )


def _day_range_window(start: int, end: int = 0) -> WindowSpec:
    return Window.partitionBy("coin_id").orderBy("day").rangeBetween(start, end)


def forecast_volatility(returns: DataFrame, latest_date: Column) -> DataFrame:
    """Forecast each coin's realised volatility as today's value, corrected towards recent averages.

    The regression uses log differences, so one model fits both low- and high-volatility coins and
    predicts a typical value rather than a mean, which keeps the absolute error small.
    The feature set and shrinkage factor are selected on the week before the test week.
    `get_backtest_report` returns the test error alongside that of a persistence baseline.
    """
    volatility = col("volatility")
    log_volatility = log1p("volatility")
    candle_count = col("candles")
    raw_features = {
        f"gap_{n}d": avg(log_volatility).over(_day_range_window(1 - n)) - log_volatility
        for n in VOLATILITY_LOOKBACK_DAYS
    }
    # A day with unusually few candles understates the coin's volatility.
    raw_features["coverage"] = log(
        candle_count / avg(candle_count).over(_day_range_window(-6))
    )
    features = {
        name: value / (1 + candle_count / MIN_RELIABLE_CANDLES)
        for name, value in raw_features.items()
    }
    examples = materialize(
        returns.filter(col("daily_return_pct").isNotNull())
        .groupBy("coin_id", unix_date("ohlc_date").alias("day"))
        .agg(
            sqrt(F.sum(col("daily_return_pct") ** 2)).alias("volatility"),
            count("*").alias("candles"),
        )
        .withColumns(
            {
                **features,
                "actual_volatility": first(volatility).over(_day_range_window(1, 1)),
            }
        )
        .filter(col("actual_volatility").isNotNull())
        .withColumn("ohlc_date", date_from_unix_date(col("day") + 1))
        .withColumn("age", datediff(latest_date, "ohlc_date"))
        .withColumn("label", log1p("actual_volatility") - log_volatility)
    )

    is_finite = greatest(*map(F.abs, ["label", *features])) < math.inf
    train_df = examples.filter((col("age") >= VOLATILITY_TEST_DAYS) & is_finite)
    feature_set, shrinkage = _select_hyperparameters(train_df)
    model, row_count = _fit_correction_model(train_df, feature_set)
    forecasts = examples.filter(col("age") < VOLATILITY_TEST_DAYS).select(
        "coin_id",
        "ohlc_date",
        volatility.alias("previous_volatility"),
        "actual_volatility",
        _corrected_forecast(model, shrinkage).alias("predicted_volatility"),
    )
    model_error, baseline_error = forecasts.agg(
        _mean_absolute_error(col("predicted_volatility")),
        _mean_absolute_error(col("previous_volatility")),
    ).first()
    return _with_backtest_report(
        forecasts,
        training_rows=row_count,
        **model._asdict(),
        correction_share=shrinkage,
        model_error=model_error,
        repeat_error=baseline_error,
    )


def _fit_correction_model(
    examples: DataFrame, feature_set: tuple[str, ...]
) -> tuple[LinearModel, int]:
    """Return the fitted model and its row count. The model is constant unless the labels vary."""
    row_count, min_label, max_label = examples.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return LinearModel(min_label or 0.0, {}), row_count
    return (
        fit_linear_model(
            LinearRegression(solver="normal", regParam=RIDGE_REG_PARAM),
            examples,
            feature_set,
        ),
        row_count,
    )


def _corrected_forecast(model: LinearModel, shrinkage: float) -> Column:
    prediction = as_double(expm1(log1p("volatility") + shrinkage * model.score()))
    return greatest(prediction, lit(0.0))


def _mean_absolute_error(prediction: Column) -> Column:
    return avg(F.abs(prediction - col("actual_volatility")))


def _select_hyperparameters(train_df: DataFrame) -> tuple[tuple[str, ...], float]:
    """Select the feature set and shrinkage with the lowest error on the held-out last training week.

    Ties go to the first candidate, which is also the result when the validation set is empty.
    """
    is_validation = col("age") < 2 * VOLATILITY_TEST_DAYS
    fit_df = train_df.filter(~is_validation)
    models = run_in_parallel(
        train_df.sparkSession,
        lambda feature_set: _fit_correction_model(fit_df, feature_set)[0],
        VOLATILITY_FEATURE_SETS,
    )
    # Cast to single precision so that task completion order cannot break ties between candidates.
    errors = [
        _mean_absolute_error(_corrected_forecast(*candidate)).cast("float")
        for candidate in product(models, SHRINKAGE_FACTORS)
    ]
    errors = [
        error or 0.0 for error in train_df.filter(is_validation).agg(*errors).first()
    ]
    return list(product(VOLATILITY_FEATURE_SETS, SHRINKAGE_FACTORS))[
        errors.index(min(errors))
    ]


def _build_trending_examples(
    snapshot: DataFrame, trending: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return each quote with its features and next-day `trended` label, plus the feature names."""
    trending_flags = trending.select(
        "coin_id", col("trend_run_date").alias("snapshot_date"), lit(1).alias("listed")
    )
    log_abs_change = log1p(F.abs(zeroifnull("price_change_pct_24h")))
    turnover = greatest(col("total_volume_24h_usd") / col("market_cap_usd"), lit(0.0))
    features = {
        **{
            f"listed_{n}d": avg(zeroifnull("listed")).over(_day_range_window(1 - n))
            for n in TRENDING_LOOKBACK_DAYS
        },
        "move": log_abs_change,
        "move_7d": avg(log_abs_change).over(_day_range_window(-6)),
        "size": log("market_cap_usd"),
        "turnover": least(turnover, lit(1.0)),
    }
    examples = (
        snapshot.join(trending_flags, ["coin_id", "snapshot_date"], "full")
        .withColumn("day", unix_date("snapshot_date"))
        .withColumns(
            {**features, "trended": count("listed").over(_day_range_window(1, 1)) > 0}
        )
        .filter(col("market_cap_usd").isNotNull())
        .select(
            "coin_id",
            date_add("snapshot_date", 1).alias("target_date"),
            "trended",
            *features,
        )
    )
    return examples, list(features)


def predict_trending(snapshot: DataFrame, trending: DataFrame) -> DataFrame:
    """Predict each tracked coin's next-day trending probability from its price and trending history.

    If the training set has only one class, the probability is constant. `get_backtest_report`
    returns the area under the ROC curve on the test dates.
    """
    examples, feature_names = _build_trending_examples(snapshot, trending)
    age = datediff(global_max(trending, "trend_run_date"), "target_date")
    examples = materialize(
        examples.withColumn("age", age).withColumn(
            "label", col("trended").cast("double")
        )
    )

    train_df = examples.filter(col("age") >= TRENDING_TEST_DAYS)
    num_positives, num_negatives = _count_labels(train_df)
    model = LinearModel(math.log((num_positives + 1) / (num_negatives + 1)), {})
    if num_positives and num_negatives:
        model = fit_linear_model(
            LogisticRegression(regParam=RIDGE_REG_PARAM), train_df, feature_names
        )

    test_df = examples.filter(col("age").between(0, TRENDING_TEST_DAYS - 1)).withColumn(
        "probability", 1 / (1 + exp(-model.score()))
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = evaluator.evaluate(test_df) if all(_count_labels(test_df)) else None
    return _with_backtest_report(
        test_df.select("coin_id", "target_date", "trended", "probability"),
        training_rows=num_positives + num_negatives,
        **model._asdict(),
        area_under_roc=auc,
    )


def _count_labels(examples: DataFrame) -> tuple[int, int]:
    return tuple(examples.agg(count_if("trended"), count_if(~col("trended"))).first())
