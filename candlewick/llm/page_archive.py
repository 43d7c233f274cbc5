"""Write web pages to WARC archives with payload deduplication, and read them back."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    get,
    isnull,
    lit,
    md5,
    nullif,
    nvl2,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
    zeroifnull,
)

from candlewick.llm.warc import assemble_captures, read_records
from candlewick.llm.warc_files import write_archive
from candlewick.operators.lookups import broadcast_if_small
from candlewick.session import written_out
from candlewick.sources.folders import Location

# Smaller payloads are not deduplicated: the revisit headers would be larger than the payload.
MIN_REVISIT_BYTES = 100
# WARC 1.1 profile URI for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_pages(pages: DataFrame, folder: str, captured_at: datetime) -> int:
    """Archive `page_id`, `url` and `html` in a new `folder` and return the WARC record count.

    Each page produces three records: a GET request, the response, and a metadata record with its
    ID and exact URL. Payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the page with the
    smallest ID stores the payload, and its duplicates get a revisit record instead.

    Null HTML is written as an empty payload, and HTML is never truncated. Null IDs sort last, and
    ties go to the smaller record ID. Record IDs are derived from the three columns, so duplicate
    rows are read back as one page. Empty input produces an empty folder. Other columns are ignored.
    """
    target = Location(pages.sparkSession, folder)
    target.make_new_folder()
    html = coalesce("html", lit(""))
    hashed_pages = pages.select(
        "page_id", "url", html.alias("html"), sha2(html, 256).alias("digest")
    )
    rank = struct(isnull("page_id"), "page_id", _record_id("response").alias("id"))
    originals = (
        hashed_pages.filter(octet_length("html") >= MIN_REVISIT_BYTES)
        .select("digest", rank.alias("rank"))
        .transform(written_out)
        .groupBy("digest")
        .agg(F.min("rank")["id"].alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    warc_date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    records = hashed_pages.join(broadcast_if_small(originals), "digest", "left").select(
        explode(_build_warc_records(warc_date)).alias("record")
    )
    record_counts = records.mapInArrow(
        partial(write_archive, target.absolute()), "records long"
    )
    return record_counts.agg(zeroifnull(F.sum("records"))).first()[0]


def read_pages(spark: SparkSession, folder: str, with_html: bool = True) -> DataFrame:
    """Read pages archived by `write_pages`, resolving each revisit to its original payload.

    The result has `page_id`, `url`, `html` (null unless `with_html` is set), `payload_bytes`,
    `payload_digest`, `record_type` and `refers_to` (the original page's ID, for revisits only).
    """
    captures = assemble_captures(read_records(spark, folder, with_html))
    metadata = from_json(
        get("metadata", 0)["payload"].cast("string"), "page_id long, url string"
    )
    content = struct(
        metadata["page_id"].alias("holder"),
        col("response.payload").cast("string").alias("html"),
        "response.payload_bytes",
        "response.payload_digest",
    )
    pages = written_out(
        captures.filter(col("response").isNotNull()).select(
            metadata.alias("about"),
            "capture_id",
            "response.record_type",
            "response.refers_to",
            content.alias("content"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = pages.filter(~is_revisit)
    revisits = pages.filter(is_revisit).drop("content")
    payloads = responses.select(col("capture_id").alias("refers_to"), "content")
    referenced_payloads = payloads.join(
        revisits.select("refers_to").distinct(), "refers_to"
    )
    resolved_revisits = revisits.join(
        broadcast_if_small(referenced_payloads), "refers_to", "left"
    )
    return responses.unionByName(resolved_revisits).select(
        "about.*",
        "content.html",
        "content.payload_bytes",
        "content.payload_digest",
        "record_type",
        when(is_revisit, col("content.holder")).alias("refers_to"),
    )


def _record_id(record_type: str) -> Column:
    """Return a deterministic, name-based UUID derived from the page and record type."""
    md5_hex = md5(concat(lit(record_type), to_json(struct("page_id", "url", "digest"))))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header_block(start_line: Column, fields: dict[str, Column]) -> Column:
    """Format a start line and the non-null header fields, terminated by a blank line."""
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat(concat_ws("\r\n", start_line, *lines), lit("\r\n\r\n"))


def _build_warc_records(warc_date: Column) -> Column:
    """Serialize a page's request, response (or revisit) and metadata records."""
    escaped_url = regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    uri = coalesce(nullif(escaped_url, lit("")), lit("about:blank"))
    capture_id = _record_id("response")
    original_id = nullif("original", capture_id)

    def build_record(
        record_type: Column, fields: dict[str, Column], media_type: str, block: Column
    ) -> Column:
        common_fields = {
            "WARC-Date": warc_date,
            "WARC-Target-URI": uri,
            "Content-Type": lit(media_type),
            "Content-Length": octet_length(block),
        }
        header = _format_header_block(
            lit("WARC/1.1"), {"WARC-Type": record_type, **fields, **common_fields}
        )
        return concat(header, block, lit("\r\n\r\n")).cast("binary")

    def build_concurrent_record(
        record_type: str, media_type: str, block: Column
    ) -> Column:
        fields = {
            "WARC-Record-ID": _record_id(record_type),
            "WARC-Concurrent-To": capture_id,
        }
        return build_record(lit(record_type), fields, media_type, block)

    uri_pattern = r"^(?:[^/?#]*//([^/?#]*))?/?([^#]*)"
    request_headers = _format_header_block(
        concat(lit("GET /"), regexp_extract(uri, uri_pattern, 2), lit(" HTTP/1.1")),
        {"Host": regexp_extract(uri, uri_pattern, 1)},
    )
    content_type = lit("text/html; charset=utf-8")
    content_length = octet_length("html")
    response_headers = _format_header_block(
        lit("HTTP/1.1 200 OK"),
        {"Content-Type": content_type, "Content-Length": content_length},
    )
    response_record = build_record(
        nvl2(original_id, lit("revisit"), lit("response")),
        {
            "WARC-Record-ID": capture_id,
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(original_id.isNotNull(), REVISIT_PROFILE),
            "WARC-Refers-To": original_id,
        },
        "application/http; msgtype=response",
        concat(response_headers, nvl2(original_id, lit(""), "html")),
    )
    return array(
        build_concurrent_record(
            "request", "application/http; msgtype=request", request_headers
        ),
        response_record,
        build_concurrent_record(
            "metadata", "application/json", to_json(struct("page_id", "url"))
        ),
    )
