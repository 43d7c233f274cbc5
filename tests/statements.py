"""Map each query to its reference SQL statement."""

from candlewick.catalog import QUERIES
from candlewick.plain_sql import plain_sql
from tests.comparison import assert_matches_sql

# Queries whose reference SQL statement has a different name from the query.
SQL_NAME_OVERRIDES = {
    "compact_cluster": "silver_hourly_timeseries",
    "stream_silver_candles": "silver_ohlc_history",
    "stream_daily_bars": "daily_bars",
    "stream_latest_quote": "latest_quotes",
    "stream_spike_alerts": "spike_alerts",
    "stream_fetch_sessions": "fetch_sessions",
    "stream_trending_counts": "trending_counts",
    "stream_trending_match": "trending_matches",
    "stored_trending": "silver_trending_coins",
    "stamped_trending": "silver_trending_coins",
    "merged_candles": "silver_ohlc_history",
    "replaced_quotes": "latest_day_quotes",
    "listed_names": "current_names",
}

# Queries with no SQL equivalent. Other modules test them by brute force or on held-out data.
QUERIES_WITHOUT_SQL = {
    "approx_twin_coins",
    "bad_tick_scores",
    "coin_segments",
    "momentum_indicators",
    "return_factors",
    "silver_restart",
    "trending_prediction",
    "volatility_forecast",
    "volatility_regimes",
    "wrapped_responses",
}

QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]

# Columns that hold the run ID or run timestamp, excluded from the comparison.
RUN_METADATA_COLUMNS = ("silver_processed_timestamp", "gold_processed_timestamp")
RUN_METADATA_COLUMNS_BY_QUERY = {
    "landing_lineage": ("bronze_loaded_at",),
    "cursor_advance": ("updated_at",),
    "run_log": ("run_id", "run_timestamp_utc"),
}


def assert_query_matches_its_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir).drop(
        *RUN_METADATA_COLUMNS, *RUN_METADATA_COLUMNS_BY_QUERY.get(name, ())
    )
    assert_matches_sql(
        result_df, data_dir, plain_sql(SQL_NAME_OVERRIDES.get(name, name))
    )
