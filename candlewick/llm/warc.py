"""Read WARC archives and assemble their records into one nested row per capture."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from candlewick.llm.warc_files import RECORD_SCHEMA, read_archives
from candlewick.operators.lookups import broadcast_if_small, prevent_broadcast
from candlewick.session import written_out

# Record types that define a capture, and record types that are attached to one.
MAIN_TYPES = ("response", "revisit", "resource")
ATTACHED_TYPES = ("request", "metadata")
RECORDS_PER_ROW = 1000


def read_records(spark: SparkSession, folder: str, bodies: bool = True) -> DataFrame:
    """Read every `.warc` and `.warc.gz` file under `folder`, returning one row per record.

    Spark lists the files and tasks stream them, so files can be of any size. `payload_bytes` and
    `payload_digest` (SHA-256) are computed from the bytes read. If `bodies` is false, `payload` is
    kept only for request and metadata records, so downstream joins do not shuffle page content. A
    corrupt record or file produces a row with `error` set.
    """
    reader = spark.read.format("binaryFile")
    files = reader.load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("path").mapInArrow(
        partial(read_archives, bodies), from_arrow_schema(RECORD_SCHEMA)
    )


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group the output of `read_records` into `capture_id`, `response`, `requests` and `metadata`.

    A response, revisit or resource record becomes a capture's `response` and provides its id. A
    request or metadata record is attached to it if either references the other in
    WARC-Concurrent-To, or if a third record links them, even across files. If several captures
    match, the smallest id is used. Records whose response is missing form a capture with a null
    `response`.

    Records with the same id are treated as duplicates and counted once. Records with no id, with
    an `error` or of any other type are dropped. A capture with far more than `records_per_row`
    attached records is split into multiple rows numbered by `part`, with the `response` in part 0.
    Empty input produces no rows, and other columns are ignored.
    """
    is_valid = (
        col("record_type").isin(*MAIN_TYPES, *ATTACHED_TYPES) & col("error").isNull()
    )
    records = written_out(
        records.where(is_valid & col("record_id").isNotNull()).select(
            *RECORD_SCHEMA.names[2:-1]
        )
    )
    capture_ids = written_out(_resolve_capture_ids(records))
    part_counts = capture_ids.groupBy("capture_id").agg(
        ceil(count("*") / records_per_row).alias("parts")
    )
    oversized_captures = broadcast_if_small(part_counts.where("parts > 1"))
    assignments = capture_ids.join(oversized_captures, "capture_id", "left").select(
        "record_id", "capture_id", pmod(xxhash64("record_id"), "parts").alias("part")
    )
    record = struct(*records.columns).alias("record")
    fallback_id = array_min("concurrent_to")
    attached_records = (
        records.where(~_is_main_record())
        .join(prevent_broadcast(assignments), "record_id", "left")
        .select(
            coalesce("capture_id", fallback_id, "record_id"), zeroifnull("part"), record
        )
    )
    main_records = records.where(_is_main_record()).select(
        col("record_id").alias("capture_id"), lit(0).alias("part"), record
    )

    def filter_by_type(*types: str) -> Column:
        return F.filter("records", lambda x: x["record_type"].isin(*types))

    distinct_records = sort_array(array_distinct(collect_set("record"))).alias(
        "records"
    )
    return (
        main_records.union(attached_records)
        .groupBy("capture_id", "part")
        .agg(distinct_records)
        .select(
            "capture_id",
            "part",
            get(filter_by_type(*MAIN_TYPES), 0).alias("response"),
            filter_by_type("request").alias("requests"),
            filter_by_type("metadata").alias("metadata"),
        )
    )


def _is_main_record() -> Column:
    return col("record_type").isin(*MAIN_TYPES)


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Return the `capture_id` of each record that is one or two hops from a main record."""
    references = records.select("record_id", explode("concurrent_to").alias("other"))
    edges = references.union(references.select("other", "record_id"))

    def propagate_ids(resolved: DataFrame) -> DataFrame:
        neighbours = edges.join(
            prevent_broadcast(resolved.toDF("other", "capture_id")), "other"
        )
        return neighbours.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )

    main_ids = records.where(_is_main_record()).select("record_id").distinct()
    one_hop = written_out(
        propagate_ids(main_ids.withColumn("capture_id", col("record_id")))
    )
    two_hop = propagate_ids(one_hop).where(col("record_id") != col("capture_id"))
    return one_hop.union(
        two_hop.join(prevent_broadcast(one_hop), "record_id", "left_anti")
    )
