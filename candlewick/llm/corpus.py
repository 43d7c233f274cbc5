"""Shared helpers for document keys, passthrough columns, filtering and skew handling."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    first,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from candlewick.operators.lookups import broadcast_if_small
from candlewick.session import materialize, repartition_across_cores

# Maximum size of a bitmap filter in 64-bit words, regardless of the number of members.
BITMAP_FILTER_WORDS = 2**21
# A hash with more rows than this is a hot key, which should not be processed by a single task.
HOT_KEY_MIN_ROWS = 1024
# By default, JSON serialisation truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = dict.fromkeys(
    ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
)


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build the `doc` key, which identifies a document even when ids are duplicated or null.

    It is a struct of `doc_id` and `fingerprint`. Structs with null fields still match in joins.
    """
    fingerprint = xxhash64(id_column, text_column).alias("fingerprint")
    return struct(col(id_column).alias("doc_id"), fingerprint).alias("doc")


def pack_row(df: DataFrame, *columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct to avoid name collisions, and append `columns`."""
    return df.select(struct("*").alias("row"), *columns)


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Reverse `pack_row`. The `extra_columns` are appended and replace input columns of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in field_names), *extra_columns
    )


def exclude_documents(
    docs: DataFrame, key: Column, excluded_docs: DataFrame
) -> DataFrame:
    """Anti-join `docs` on `key` against the `doc` column of `excluded_docs`."""
    excluded_keys = broadcast_if_small(excluded_docs.select("doc"))
    return unpack_row(pack_row(docs, key).join(excluded_keys, "doc", "left_anti"))


def prefilter_by_bitmap(
    df: DataFrame, members: DataFrame, key_hash: Column
) -> DataFrame:
    """Keep the rows whose 64-bit `key_hash` occurs in `members`, allowing a few false positives.

    Uses a broadcast bitmap of bounded size to reduce a large table before an exact join.
    """
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = members.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def salt_hot_keys(df: DataFrame, key_column: str, hash_column: str) -> DataFrame:
    """Salt `hash_column` so that every row of a hot key gets a distinct value.

    Exact duplicates are indistinguishable, so they are counted before any shuffle and regenerated with
    sequence numbers, about sqrt(count) per task. The result does not depend on partitioning.
    Rows with the same hash must share a `key_column` value. If no key is hot, only that column is read.
    """

    def find_hot_keys(column: str) -> DataFrame:
        return (
            df.groupBy(column)
            .count()
            .filter(col("count") > HOT_KEY_MIN_ROWS)
            .select(column)
        )

    if find_hot_keys(key_column).isEmpty():
        return df
    hot_hashes = broadcast_if_small(find_hot_keys(hash_column))
    duplicate_counts = materialize(
        pack_row(df.join(hot_hashes, hash_column, "left_semi"))
        .groupBy(to_json("row", _LOSSLESS_JSON_OPTIONS).alias("content"))
        .agg(first("row").alias("row"), count("*").alias("copies"))
        .withColumn("content", xxhash64("content"))
    )
    chunk_size = ceil(sqrt("copies"))
    last_index = col("copies") - 1
    chunks = duplicate_counts.withColumn(
        "first", explode(sequence(lit(0), last_index, chunk_size))
    )
    copy_indices = sequence("first", least(col("first") + chunk_size - 1, last_index))
    exploded_df = repartition_across_cores(chunks, "content", "first").withColumn(
        "number", explode(copy_indices)
    )
    # Spark 4.1 mixes up the fields of `row` if a generator's inputs are not referenced downstream.
    salted_hash = xxhash64("content", "copies", "first", "number")
    salted_df = unpack_row(
        exploded_df.withColumn(hash_column, salted_hash), hash_column
    )
    return df.join(hot_hashes, hash_column, "left_anti").unionByName(salted_df)


def exclusive_cumsum(value: Column | str, window: WindowSpec) -> Column:
    """Return the cumulative sum of `value` over `window`, excluding the current row."""
    return zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def mul_div_floor(value: Column, numerator: Column, denominator: Column) -> Column:
    """Return `value * numerator / denominator` rounded down, exact even if the product overflows a long."""
    return call_function("div", value.cast("decimal(19, 0)") * numerator, denominator)
