"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from candlewick.plain_sql import plain_sql
from candlewick.plans.flatten import LINEAGE_COLUMNS
from candlewick.sources.dataset import Dataset
from candlewick.sources.feeds import CANDLES, CHARTS, MARKETS, TRENDING
from candlewick.sources.folders import VersionedDocument
from candlewick.streaming import alerts, prices, trending
from tests.builders import (
    EdgeCaseExportGenerator,
    timestamp_at,
    bronze,
    chart,
    to_local_naive,
    make_envelope,
)
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    return Dataset(
        spark, EdgeCaseExportGenerator(2).write(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture
def stop_once(monkeypatch):
    """Return a runner that crashes a job after its first write, before it checkpoints progress."""
    original_publish = VersionedDocument.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise ConnectionError

    def run_with_failure(job, lake):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedDocument, "publish", publish_then_fail)
            job(lake)

    return run_with_failure


HASH_SPLIT_FILTER = "pmod(xxhash64(source_file_path, bronze_loaded_at), 2) = 0"
OLDEST_FIRST_FILTER = "bronze_loaded_at < '2025-04-15'"
NEWEST_FIRST_FILTER = "bronze_loaded_at > '2025-04-15'"


@pytest.mark.parametrize(
    ("job", "statement", "first_batch"),
    [
        (prices.update_candles, "silver_ohlc_history", {CANDLES: OLDEST_FIRST_FILTER}),
        (alerts.update_spike_alerts, "spike_alerts", {CHARTS: OLDEST_FIRST_FILTER}),
        (prices.update_daily_bars, "daily_bars", {CHARTS: HASH_SPLIT_FILTER}),
        (prices.update_latest_quotes, "latest_quotes", {MARKETS: NEWEST_FIRST_FILTER}),
        (alerts.update_fetch_sessions, "fetch_sessions", {CHARTS: HASH_SPLIT_FILTER}),
        (
            trending.update_trending_counts,
            "trending_counts",
            {TRENDING: NEWEST_FIRST_FILTER},
        ),
        (
            trending.update_trending_matches,
            "trending_matches",
            {TRENDING: NEWEST_FIRST_FILTER, MARKETS: HASH_SPLIT_FILTER},
        ),
    ],
)
def test_stream_ignores_uncommitted_append_and_recovers_from_mid_batch_failure(
    export, lake, stop_once, monkeypatch, job, statement, first_batch
):
    for feed, condition in first_batch.items():
        lake.bronze(feed).append(export.bronze(feed).filter(condition))
    initial_rows = job(lake).read().collect()
    for feed in first_batch:
        with monkeypatch.context() as patch, pytest.raises(
            AttributeError, match="publish"
        ):
            patch.delattr(VersionedDocument, "publish")
            lake.bronze(feed).append(export.bronze(feed), loose=True)
    assert_rows_equal(job(lake).read(), initial_rows)
    for feed, condition in first_batch.items():
        lake.bronze(feed).append(export.bronze(feed).filter(f"NOT ({condition})"))
    stop_once(job, lake)
    ignored_columns = LINEAGE_COLUMNS if job is prices.update_latest_quotes else ()
    assert_matches_sql(
        job(lake).read().drop(*ignored_columns), export.folder, plain_sql(statement)
    )


def test_late_fetch_merges_two_sessions_across_gaps_of_exactly_36_hours(spark, lake):
    def ingest_fetches(*timestamps):
        rows = [
            make_envelope(None, coin="a", ingestion_timestamp=ts.isoformat())
            for ts in timestamps
        ]
        lake.bronze(CHARTS).append(bronze(spark, CHARTS, rows))
        return (
            alerts.update_fetch_sessions(lake).read().select("last_fetch_at", "fetches")
        )

    start = timestamp_at()
    end = timestamp_at(hours=72)
    past_timeout = timestamp_at(hours=108, seconds=1e-6)
    assert ingest_fetches(start, end, past_timeout).count() == 3
    assert_rows_equal(
        ingest_fetches(timestamp_at(hours=36), end),
        [(to_local_naive(end), 3), (to_local_naive(past_timeout), 1)],
    )


@pytest.mark.parametrize(
    ("job", "module", "step"),
    [
        (prices.update_daily_bars, prices, "merged_bars"),
        (alerts.update_spike_alerts, alerts, "with_volume_spikes"),
        (alerts.update_fetch_sessions, alerts, "joined_stretches"),
    ],
)
def test_micro_batch_recomputes_only_affected_coins(
    spark, lake, monkeypatch, job, module, step
):
    def ingest_batch(load_index, coins):
        rows = [
            make_envelope(
                chart([(timestamp_at(hours=load_index), 1.0, 5)]), load_index, coin
            )
            for coin in coins
        ]
        lake.bronze(CHARTS).append(bronze(spark, CHARTS, rows), loose=True)
        job(lake)

    ingest_batch(0, "abc")
    original_step = getattr(module, step)
    recomputed_coins = set()

    def spy_step(df):
        recomputed_coins.update(row.coin_id for row in df.collect())
        return original_step(df)

    monkeypatch.setattr(module, step, spy_step)
    ingest_batch(1, "a")
    assert recomputed_coins == {"a"}
