"""Test the physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql.functions import col, when

from candlewick.analytics import queries as analytics
from candlewick.audits import queries as audits
from candlewick.operators.lookups import broadcast_if_small
from candlewick.operators.slices import filter_after_cursor
from candlewick.plans.silver import HOURLY_TIMESERIES
from candlewick.sources.dataset import Dataset
from candlewick.sources.feeds import CHARTS
from tests.builders import timestamp_at


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def charts(spark, small_data_dir):
    return Dataset(spark, small_data_dir).bronze(CHARTS)


def test_chart_arrays_are_zipped_without_shuffle(charts, plan_of):
    assert "Exchange" not in plan_of(HOURLY_TIMESERIES.kept(charts))


def test_cleaning_partially_deduplicates_before_single_shuffle(charts, plan_of):
    _, before_shuffle = plan_of(HOURLY_TIMESERIES.rows(charts)).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_cursor_filter_is_pushed_down_to_scan(charts, plan_of):
    assert "GreaterThan(bronze_loaded_at" in plan_of(
        filter_after_cursor(charts, timestamp_at())
    )


def test_report_prunes_unused_quote_fields(spark, small_data_dir, capsys):
    analytics.pegged_coins(spark, small_data_dir).explain("formatted")
    (read_schema,) = (
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    )
    assert "current_price" in read_schema and "total_supply" not in read_schema


@pytest.mark.parametrize(
    ("max_bytes", "strategy"), [(2**20, "Broadcast"), (10, "skew=true")]
)
def test_lookup_is_broadcast_or_falls_back_to_skew_join(
    spark, plan_of, max_bytes, strategy
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_key = when(col("id") % 3 > 0, 0).otherwise(col("id") % 1000)
    df = session.range(0, 60_000, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = broadcast_if_small(df.groupBy("key").count(), max_bytes)
    assert strategy in plan_of(df.join(lookup_df, "key"))


def test_envelope_audits_prune_payload_column(spark, small_data_dir, plan_of):
    assert "payload" not in plan_of(audits.latest_batch(spark, small_data_dir))


@pytest.mark.parametrize(
    "query",
    [
        analytics.market_breadth,
        analytics.trending_forward_returns,
        analytics.value_at_risk,
    ],
)
def test_exact_order_statistics_reuse_exchange(spark, small_data_dir, plan_of, query):
    assert "ReusedExchange" in plan_of(query(spark, small_data_dir))


@pytest.mark.parametrize(
    "query", [audits.snapshot_price_asof, audits.candle_price_reconciliation]
)
def test_asof_matching_uses_no_join_operator(spark, small_data_dir, plan_of, query):
    assert "Join" not in plan_of(query(spark, small_data_dir))


def test_correlations_are_aggregated_without_shuffle_after_join(
    spark, small_data_dir, plan_of
):
    after_join = plan_of(analytics.return_correlation(spark, small_data_dir)).split(
        "Join"
    )[0]
    assert "Exchange" not in after_join
