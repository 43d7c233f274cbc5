"""Audits of API responses and landing files before they are loaded into bronze."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    flatten,
    json_array_length,
    json_object_keys,
    lit,
    map_keys,
    max_by,
    octet_length,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructType, VariantType

from candlewick.functions.conversions import (
    as_double,
    epoch_seconds_to_timestamp,
    instant_from_text,
    utc_date,
)
from candlewick.functions.documents import missing_keys, parse_json_documents
from candlewick.functions.nested import cast_by_name
from candlewick.operators.merge import deduplicate_by_key
from candlewick.plans.bronze import classify_files, readable_files
from candlewick.plans.landing import is_valid_response
from candlewick.sources import feeds
from candlewick.sources.feeds import ENVELOPE_COLUMNS, FEEDS, Feed


def _pass_fail_status(passed: Column) -> Column:
    return when(passed, "PASS").otherwise("FAIL").alias("status")


def summarize_collector_runs(responses_df: DataFrame) -> DataFrame:
    """Summarize coins collected, successful feeds and failed attempts per collector run."""

    def is_success(feed: Feed) -> Column:
        return col("usable") & (col("source_endpoint") == feed.name)

    coin_count = when(is_success(feeds.MARKETS), json_array_length("body"))
    latest_count = max_by(
        coin_count, when(is_success(feeds.MARKETS), col("response_id"))
    )
    return (
        responses_df.withColumn("usable", is_valid_response())
        .groupBy("pipeline_run_id")
        .agg(
            F.min("run_started_at").alias("run_timestamp_utc"),
            zeroifnull(latest_count).cast("bigint").alias("coins_collected"),
            count_distinct(when(is_success(feeds.CANDLES), col("coin_id"))).alias(
                "ohlc_files_saved"
            ),
            count_distinct(when(is_success(feeds.CHARTS), col("coin_id"))).alias(
                "market_chart_files"
            ),
            bool_or(is_success(feeds.TRENDING)).alias("trending_saved"),
            bool_or(is_success(feeds.GLOBAL)).alias("global_saved"),
            count("*").alias("attempts"),
            count_if(~col("usable")).alias("failed_attempts"),
            count_if(col("http_status") == 429).alias("rate_limited"),
        )
    )


def summarize_call_outcomes(responses_df: DataFrame) -> DataFrame:
    """Count API calls per feed and day that succeeded first try, succeeded on retry or failed."""
    first_success = col("first_success")
    calls_df = responses_df.groupBy(
        "pipeline_run_id", "source_endpoint", "coin_id"
    ).agg(
        utc_date(F.min("run_started_at")).alias("run_date"),
        F.min(when(is_valid_response(), col("attempt"))).alias("first_success"),
        count("*").alias("attempts"),
        count_if(col("http_status").isNull()).alias("timeouts"),
    )
    return calls_df.groupBy("source_endpoint", "run_date").agg(
        count("*").alias("calls"),
        count_if(first_success <= 1).alias("first_try"),
        count_if(first_success > 1).alias("recovered"),
        count_if(first_success.isNull()).alias("lost"),
        F.sum("attempts").alias("attempts"),
        F.sum("timeouts").alias("timeouts"),
    )


def classify_landing_files(files_df: DataFrame) -> DataFrame:
    """Return each landing file's status and size, plus its envelope metadata if it is readable."""
    envelope_schema = StructType.fromDDL(
        "pipeline_run_id string, coin_id string, ingestion_timestamp string"
    )
    classified_df = classify_files(files_df).withColumn(
        "size_bytes", octet_length("content").cast("bigint")
    )
    return (
        parse_json_documents(
            classified_df,
            "document",
            envelope_schema,
            ["file_path", "feed", "status", "size_bytes"],
        )
        .withColumn("ingested_at", instant_from_text(col("ingestion_timestamp")))
        .drop("ingestion_timestamp")
    )


def count_missing_required_columns(files_df: DataFrame) -> DataFrame:
    """Count each feed's readable files, grouped by their missing required top-level keys."""
    required_by_feed = create_map(
        *[lit(item) for feed in FEEDS for item in (feed.name, list(feed.required))]
    )
    missing_cols = missing_keys(
        json_object_keys("document"), required_by_feed[col("feed")]
    )
    return (
        readable_files(files_df)
        .groupBy("feed", missing_cols.alias("missing_cols"))
        .agg(count("*").alias("files"), F.min("file_path").alias("first_file"))
        .select("*", _pass_fail_status(col("missing_cols") == ""))
    )


def validate_daily_files(files_df: DataFrame) -> DataFrame:
    """Validate the five bronze tables that each day's files would produce if loaded in isolation.

    A table passes if it has rows, and each envelope column occurs in at least one file.
    """
    envelope_cols = lit(list(ENVELOPE_COLUMNS))
    table_by_feed = create_map(
        *[lit(item) for feed in FEEDS for item in (feed.name, feed.table)]
    )
    file_counts_df = (
        classify_files(files_df)
        .groupBy(
            utc_date("modified_at").alias("arrival_date"),
            when(col("status").isin("ok", "broken"), col("feed")).alias("loads_as"),
            array_intersect(envelope_cols, json_object_keys("document")).alias(
                "present"
            ),
        )
        .count()
    )
    matches_feed = col("loads_as") == col("feed")
    present_cols = flatten(collect_set(when(matches_feed, col("present"))))
    return (
        file_counts_df.select("*", explode(table_by_feed).alias("feed", "source_table"))
        .groupBy("arrival_date", "source_table")
        .agg(
            F.sum(when(matches_feed, col("count")).otherwise(0)).alias("row_count"),
            missing_keys(present_cols, envelope_cols).alias("missing_cols"),
        )
        .select(
            "*", _pass_fail_status((col("row_count") > 0) & (col("missing_cols") == ""))
        )
    )


def unpivot_totals_by_currency(files_df: DataFrame) -> DataFrame:
    """Unpivot each day's earliest global market totals to one row per currency in the data."""

    def variant_to_double(value: Column) -> Column:
        return as_double(cast_by_name(value, VariantType(), DoubleType()))

    def extract_currency_map(name: str) -> Column:
        amounts = try_variant_get("data", f"$.{name}", "map<string, variant>")
        return transform_values(
            amounts, lambda _, amount: variant_to_double(amount)
        ).alias(name)

    total_cols = ("total_market_cap", "total_volume")
    updated_at = epoch_seconds_to_timestamp(
        variant_to_double(try_variant_get("data", "$.updated_at", "variant"))
    )
    totals_df = (
        readable_files(files_df)
        .filter(col("feed") == feeds.GLOBAL.name)
        .withColumn(
            "data",
            try_variant_get(try_parse_json("document"), "$.payload.data", "variant"),
        )
        .select(
            "file_path",
            updated_at.alias("updated_at"),
            *map(extract_currency_map, total_cols),
        )
        .filter(col("updated_at").isNotNull())
        .withColumn("stats_date", utc_date("updated_at"))
    )
    currencies = array_union(
        *[coalesce(map_keys(name), array()) for name in total_cols]
    )
    return (
        deduplicate_by_key(totals_df, ["stats_date"], ["updated_at", "file_path"])
        .withColumn("currency", explode(currencies))
        .select(
            "stats_date",
            "currency",
            *[col(c)[col("currency")].alias(c) for c in total_cols],
        )
    )
