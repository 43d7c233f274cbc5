"""API responses to landing files: one envelope per feed, coin and collector run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    date_format,
    from_json,
    get,
    left,
    length,
    lit,
    max_by,
    regexp_replace,
    split,
    struct,
    to_json,
    when,
)

from candlewick.functions.conversions import instant_from_text
from candlewick.functions.documents import first_non_whitespace_char, is_one_value
from candlewick.session import repartition_across_cores
from candlewick.sources.feeds import ENVELOPE_FIELDS, FEED_NAMES, PER_COIN_FEED_NAMES
from candlewick.sources.lake import Lake
from candlewick.sources.run_log import Run

TOP_N_COINS = 50
SCHEMA_VERSION = "1.0"
UNKNOWN_FEED = "unknown"

# The payload is the last field. Quotes inside the preceding fields are escaped, so the first
# occurrence of this string is always the key itself.
_PAYLOAD_KEY = ',"payload":'


def _requested_coin_id() -> Column:
    """Return the requested coin id for per-coin feeds; null for other feeds."""
    return when(col("source_endpoint").isin(PER_COIN_FEED_NAMES), col("coin_id"))


def is_valid_response() -> Column:
    """Check whether a response is complete, successful and from a known feed. Never null."""
    feed = col("source_endpoint")
    body = col("body")
    has_valid_coin_id = col("coin_id").rlike(r"\A[A-Za-z0-9-]+\z")
    return (
        (col("http_status") == 200)
        & feed.isin(FEED_NAMES)
        & (has_valid_coin_id | ~feed.isin(PER_COIN_FEED_NAMES))
        & first_non_whitespace_char(body).isin("{", "[")
        & is_one_value(body)
    ).eqNullSafe(True)


def landing_path() -> Column:
    """Build `FEED[/COIN]/YYYY/MM/DD/FEED[_COIN]_YYYYMMDD_HHMMSS.json` from the run's start time."""
    prefix_cols = ("source_endpoint", _requested_coin_id())
    file_name = concat_ws(
        "_", *prefix_cols, date_format("run_started_at", "yyyyMMdd_HHmmss'.json'")
    )
    return concat_ws(
        "/", *prefix_cols, date_format("run_started_at", "yyyy/MM/dd"), file_name
    )


def build_envelope_json(
    top_n_coins: int = TOP_N_COINS, **extra_fields: Column
) -> Column:
    """Wrap the response body, verbatim, in a JSON envelope with the run's metadata.

    `extra_fields` adds metadata fields or overrides those of the same name.
    """
    fields = {
        "ingestion_timestamp": date_format(
            "run_started_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
        ),
        "pipeline_run_id": col("pipeline_run_id"),
        "source_endpoint": col("source_endpoint"),
        "top_n_coins_config": lit(top_n_coins),
        "schema_version": lit(SCHEMA_VERSION),
        "coin_id": _requested_coin_id(),
        **extra_fields,
    }
    metadata = to_json(struct(*[value.alias(name) for name, value in fields.items()]))
    return concat(regexp_replace(metadata, r"\}\z", _PAYLOAD_KEY), "body", lit("}"))


def wrap_responses(responses_df: DataFrame) -> DataFrame:
    """Return the landing files to write, as `(feed, file_path, content, calls)`.

    Valid responses are deduplicated by path, keeping the highest `response_id`. The invalid
    responses of each feed are counted in one additional row with a null path.
    """
    feed = col("source_endpoint")
    with_path_df = responses_df.withColumn(
        "file_path", when(is_valid_response(), landing_path())
    )
    content = when(col("file_path").isNotNull(), build_envelope_json())
    return (
        with_path_df.withColumn("content", content)
        .groupBy(
            when(feed.isin(FEED_NAMES), feed).otherwise(UNKNOWN_FEED).alias("feed"),
            "file_path",
        )
        .agg(
            max_by("content", "response_id").alias("content"), count("*").alias("calls")
        )
    )


def unwrap_envelopes(files_df: DataFrame) -> DataFrame:
    """Parse `build_envelope_json` output into typed metadata and the original payload string."""
    parts = split("content", _PAYLOAD_KEY, 2)
    parsed_df = files_df.select(
        "file_path",
        from_json(concat(parts[0], lit("}")), ENVELOPE_FIELDS).alias("metadata"),
        get(parts, 1).alias("rest"),
    )
    return parsed_df.select(
        "file_path", "metadata.*", left("rest", length("rest") - 1).alias("payload")
    ).withColumn("ingestion_timestamp", instant_from_text(col("ingestion_timestamp")))


def land_responses(
    lake: Lake, responses_df: DataFrame, run: Run
) -> dict[str, dict[str, int]]:
    """Save the valid responses and return the counts of saved files and failed calls per feed.

    Idempotent: paths depend only on the responses, so a rerun rewrites the same files.
    """
    with lake.log.record("landing", "responses", run) as summary:
        saved_df = lake.landing.saving(
            repartition_across_cores(wrap_responses(responses_df), "file_path")
        )
        failed_calls = when(col("file_path").isNull(), col("calls")).otherwise(0)
        feed_counts_df = saved_df.groupBy("feed").agg(
            count("file_path"), F.sum(failed_calls)
        )
        summary["feeds"] = {
            feed: {"files_saved": file_count, "failed_calls": failure_count}
            for feed, file_count, failure_count in feed_counts_df.collect()
        }
    return summary["feeds"]
