import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from candlewick.functions import conversions, measures
from candlewick.functions.documents import is_one_value, parse_json_documents
from candlewick.functions.nested import conform_to_schema, widen_type
from candlewick.session import create_local_dataframe
from tests.builders import to_local_naive


def assert_function_outputs(spark, function, input_type, cases):
    df = create_local_dataframe(
        spark, [(value,) for value, _ in cases], f"value {input_type}"
    )
    results = [row[0] for row in df.select(function(col("value"))).collect()]
    assert results == [expected for _, expected in cases]


def utc_to_local_naive(*datetime_args):
    return to_local_naive(datetime(*datetime_args, tzinfo=UTC))


def test_integer_casts_truncate_and_return_null_on_overflow(spark):
    cases = [
        (2.7, 2),
        (-2.7, -2),
        (2.0**63, None),
        (-(2.0**63), -(2**63)),
        (math.nan, None),
    ]
    assert_function_outputs(spark, conversions.as_bigint, "double", cases)
    assert_function_outputs(
        spark, conversions.as_int, "bigint", [(2**31 - 1, 2**31 - 1), (2**31, None)]
    )


def test_double_cast_returns_null_for_non_finite_values(spark):
    cases = [(1.5, 1.5), (math.nan, None), (math.inf, None), (-math.inf, None)]
    assert_function_outputs(spark, conversions.as_double, "double", cases)


def test_epoch_millis_are_truncated_to_seconds(spark):
    cases = [
        (1743465723999.0, utc_to_local_naive(2025, 4, 1, 0, 2, 3)),
        (253402300800000.0, None),
        (-1e300, None),
    ]
    assert_function_outputs(spark, conversions.instant_from_millis, "double", cases)


def test_only_iso_8601_strings_parse_as_timestamps(spark):
    cases = [
        (
            "2025-12-20T09:23:05.917Z",
            utc_to_local_naive(2025, 12, 20, 9, 23, 5, 917000),
        ),
        (
            "2025-12-20T01:00:00.000001+02:00",
            utc_to_local_naive(2025, 12, 19, 23, 0, 0, 1),
        ),
        ("2025-12-20T09:23Z", utc_to_local_naive(2025, 12, 20, 9, 23)),
        ("2025-12-20T09:23+01:00", utc_to_local_naive(2025, 12, 20, 8, 23)),
        (
            "2025-12-20T09:23:05,917Z",
            utc_to_local_naive(2025, 12, 20, 9, 23, 5, 917000),
        ),
        *[
            (text, None)
            for text in ["", "n/a", "2025", "12:30", "2025-02-30T00:00:00Z", None]
        ],
    ]
    assert_function_outputs(spark, conversions.instant_from_text, "string", cases)


def test_dates_before_1970_are_not_rounded_up(spark):
    cases = [(datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC), date(1969, 12, 31))]
    assert_function_outputs(spark, conversions.utc_date, "timestamp", cases)


def test_zero_or_null_change_is_bearish_for_market_and_flat_for_coin(spark):
    sentiments = [(0.1, "Bullish"), (0.0, "Bearish"), (None, "Bearish")]
    categories = [(0.1, "Gainer"), (-0.1, "Loser"), (0.0, "Flat"), (None, "Flat")]
    assert_function_outputs(spark, measures.market_sentiment, "double", sentiments)
    assert_function_outputs(spark, measures.move_category, "double", categories)


def test_valid_document_is_exactly_one_json_value(spark):
    valid = ['{"a": 1}', " [1, 2]\n", '{"a": 1, "a": 2}', "7"]
    # Deliberately malformed for this test.
    malformed = [
        '{"a": 1} x',
        "{},{}",
        '{}],"x"]',
        "{'a': 1}",
        '{"a": NaN}',
        "[1,",
        "",
        None,
    ]
    cases = [(text, True) for text in valid] + [(text, False) for text in malformed]
    assert_function_outputs(spark, is_one_value, "string", cases)


def test_type_mismatch_nulls_only_the_affected_value(spark):
    documents = [
        '{"points": [[1, 2.5]], "n": 3, "s": "x"}',
        '{"points": [[1, "2", true], 7, [3]], "n": 3.9, "s": {"a": 1}}',
        '{"points": {"error": 1}, "n": 1e30, "s": "x"}',
        '{"n": "3", "s": 7}',
        '{"s": [1]}',
        None,
    ]
    df = create_local_dataframe(spark, [(text,) for text in documents], "text string")
    schema = StructType.fromDDL("points array<array<double>>, n bigint, s string")
    assert parse_json_documents(df, "text", schema).collect() == [
        ([[1.0, 2.5]], 3, "x"),
        ([[1.0, None, None], None, [3.0]], 3, None),
        (None, None, "x"),
        *[(None, None, None)] * 3,
    ]


@pytest.mark.parametrize(
    ("old", "new", "both"),
    [
        ("a bigint", "a double, b string", "a double, b string"),
        ("a void", "a array<bigint>", "a array<bigint>"),
        ("a array<bigint>", "a boolean", "a string"),
        (
            "a array<struct<x: bigint>>",
            "a array<struct<y: string>>",
            "a array<struct<x: bigint, y: string>>",
        ),
    ],
)
@pytest.mark.usefixtures("spark")
def test_type_widening(old, new, both):
    assert widen_type(
        StructType.fromDDL(old), StructType.fromDDL(new)
    ) == StructType.fromDDL(both)


def test_conform_to_schema_matches_nested_fields_by_name(spark):
    df = spark.sql("SELECT array(named_struct('x', 1L, 'y', array(2)), NULL) AS `a.b`")
    schema = StructType.fromDDL(
        "c int, `a.b` array<struct<z: int, y: string, x: double>>"
    )
    assert conform_to_schema(df, schema).collect() == [
        (None, [(None, "[2]", 1.0), None])
    ]
