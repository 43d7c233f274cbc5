"""Test ingestion from API responses to bronze. The malformed responses and files are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from candlewick.audits.files import count_missing_required_columns, validate_daily_files
from candlewick.plans.landing import build_envelope_json, land_responses
from candlewick.plans.silver import MARKET_SNAPSHOT
from candlewick.session import create_local_dataframe
from candlewick.sources.feeds import CANDLES, FEED_NAMES, MARKETS
from candlewick.sources.run_log import Run
from candlewick.steps.storage import wrapped_responses
from tests.builders import (
    RESPONSES_SCHEMA,
    timestamp_at,
    make_landing_file_content,
    landing_files,
)
from tests.comparison import assert_rows_equal, run_sql_to_pandas


@pytest.fixture
def responses(spark):
    started_at = timestamp_at(hours=9, seconds=1.5)
    calls = [
        ("ohlc", "coin-1", 200, "[[1]]"),
        ("ohlc", "coin-1", 200, "[[0.12345678901234567890123]]"),
        ("ohlc", "coin-1", 200, "[[3"),
        ("global", "stray", 200, "{}"),
        ("global", None, 429, "{}"),
        ("venues", None, 200, "{}"),
    ]
    return create_local_dataframe(
        spark,
        [(n, "r", started_at, *call, 1) for n, call in enumerate(calls)],
        RESPONSES_SCHEMA,
    )


def test_latest_valid_response_lands_unchanged_and_rerun_is_idempotent(lake, responses):
    for _ in range(2):
        assert land_responses(lake, responses, Run()) == {
            "ohlc": {"files_saved": 1, "failed_calls": 1},
            "global": {"files_saved": 1, "failed_calls": 1},
            "unknown": {"files_saved": 0, "failed_calls": 1},
        }
    root = Path(lake.landing.root)
    files = {
        str(f.relative_to(root)): f.read_text() for f in root.rglob("*") if f.is_file()
    }
    assert len(files) == 2
    assert (
        "0.12345678901234567890123"
        in files["ohlc/coin-1/2025/04/01/ohlc_coin-1_20250401_090001.json"]
    )
    assert json.loads(files["global/2025/04/01/global_20250401_090001.json"]) == {
        "ingestion_timestamp": "2025-04-01T09:00:01.500000+00:00",
        "pipeline_run_id": "r",
        "source_endpoint": "global",
        "top_n_coins_config": 50,
        "schema_version": "1.0",
        "payload": {},
    }


def test_extra_metadata_overrides_envelope_fields(responses):
    envelope_json = build_envelope_json(schema_version=lit("2"), region=lit("eu"))
    envelope = json.loads(responses.select(envelope_json).first()[0])
    assert (envelope["schema_version"], envelope["region"]) == ("2", "eu")


def test_envelope_payloads_match_responses(spark, small_data_dir):
    expected_pdf = run_sql_to_pandas(small_data_dir, "landing_ingest")
    envelopes = wrapped_responses(spark, small_data_dir).collect()
    assert {path: json.loads(text)["payload"] for path, text in envelopes} == {
        row.file_path: json.loads(row.payload) for row in expected_pdf.itertuples()
    }


def test_file_validation_reports_only_missing_columns(spark):
    files = {
        f"{feed}/1.json": make_landing_file_content([], coin_id=None)
        for feed in FEED_NAMES[2:]
    }
    files = landing_files(
        spark, files | {"ohlc/1.json": {"pipeline_run_id": None, "Payload": 1}}
    )
    assert_rows_equal(
        count_missing_required_columns(files)
        .where("status = 'FAIL'")
        .select("feed", "missing_cols"),
        [("ohlc", "coin_id,payload")],
    )
    assert_rows_equal(
        validate_daily_files(files)
        .where("status = 'FAIL'")
        .select("source_table", "row_count"),
        [("coins_markets_raw", 0), ("ohlc_raw", 1)],
    )


def find_leaf_fields(values, path=None):
    """Yield the path and inferred type of each leaf field by scanning all the JSON values."""
    values = [value for value in values if value is not None]
    value_types = set(map(type, values))
    if value_types == {dict}:
        for key in set().union(*values):
            child_path = key if path is None else f"{path}.{key}"
            yield from find_leaf_fields(
                [value.get(key) for value in values], child_path
            )
    elif value_types == {list}:
        yield from find_leaf_fields(
            [item for value in values for item in value], f"{path}[]"
        )
    elif value_types == {int} and all(-(2**63) <= value < 2**63 for value in values):
        yield path, "bigint"
    elif value_types and value_types <= {int, float}:
        yield path, "double"
    else:
        yield path, "boolean" if value_types == {bool} else "string"
