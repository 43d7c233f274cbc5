"""Split an ordered corpus into contiguous shards of near-equal size in bytes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from candlewick.functions.nested import quoted
from candlewick.llm.corpus import (
    pack_row,
    mul_div_floor,
    exclusive_cumsum,
    unpack_row,
    salt_hot_keys,
)
from candlewick.operators.ranges import with_range_index
from candlewick.session import materialize, get_shuffle_partitions, written_out

ROW_OVERHEAD_BYTES = 16
# Ranges are hash-partitioned across tasks, so each task needs several to balance the load.
RANGES_PER_TASK = 4


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Add `size`, corpus-wide `byte_offset`, `shard` and `slot` columns to each row.

    `size` is the text's UTF-8 length plus `ROW_OVERHEAD_BYTES`. Shard boundaries are evenly spaced
    and each row is assigned by its midpoint, so shard sizes differ from the mean by at most the
    size of the largest row. `slot` is the zero-based row number within the shard.

    Rows are range-partitioned by key. A row's offset is the total of all earlier ranges plus the
    running sum within its own, which avoids a single-task sort and shuffles the texts only once.

    Null texts are treated as empty and null keys sort first. Ties are broken by a row hash. Each
    duplicate row gets its own slot, and hot keys are salted across several ranges. Shards can be
    empty if a text is larger than a shard or there are too few rows. Empty input gives empty
    output. The added columns overwrite existing columns of the same name.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    hash_columns = [
        quoted(name)
        for name, dtype in docs.dtypes
        if dtype in ("string", "int", "bigint")
    ]
    sort_key = struct(*order_by).alias("order")
    tiebreaker = xxhash64(*hash_columns).alias("tie")
    size = zeroifnull(octet_length(text_column)).cast("long") + ROW_OVERHEAD_BYTES
    keyed_rows = salt_hot_keys(
        pack_row(docs, sort_key, tiebreaker, size.alias("size")), "order", "tie"
    )
    keyed_rows = keyed_rows.select("row", struct("order", "tie").alias("key"), "size")
    row_sizes = written_out(keyed_rows.drop("row"))
    num_ranges = RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    ranges = materialize(_compute_range_boundaries(row_sizes, num_ranges))

    shard_starts = (
        _assign_offsets_and_shards(row_sizes, ranges, num_ranges, num_shards)
        .groupBy("shard")
        .agg(F.min("number").alias("first"))
    )
    sharded_rows = _assign_offsets_and_shards(
        keyed_rows, ranges, num_ranges, num_shards
    ).join(broadcast(shard_starts), "shard")
    rows_with_slots = sharded_rows.withColumn("slot", col("number") - col("first"))
    return unpack_row(rows_with_slots, "size", "byte_offset", "shard", "slot")


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` as Parquet partitioned by `shard`, and read it back.

    A shard can span several files, each sorted by slot, so its size is not limited by one task.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _compute_range_boundaries(row_sizes: DataFrame, num_ranges: int) -> DataFrame:
    """Return up to `num_ranges` ranges, each with its first key and starting row and byte offsets."""
    partition_stats = (
        row_sizes.repartitionByRange(num_ranges, "key")
        .withColumn("part", spark_partition_id())
        .groupBy("part")
        .agg(
            F.min("key").alias("first_key"),
            count("*").alias("rows"),
            F.sum("size").alias("sum"),
        )
    )
    key_window = Window.orderBy("first_key")
    return partition_stats.select(
        (row_number().over(key_window) - 1).alias("range"),
        "first_key",
        exclusive_cumsum("rows", key_window).alias("rows_before"),
        exclusive_cumsum("sum", key_window).alias("bytes_before"),
        F.sum("sum").over(Window.partitionBy()).alias("total"),
    )


def _assign_offsets_and_shards(
    df: DataFrame, ranges: DataFrame, num_ranges: int, num_shards: int
) -> DataFrame:
    """Add each row's global row `number` and `byte_offset` in key order, and its `shard`."""
    range_starts = ranges.agg(sort_array(collect_list("first_key"))).scalar()
    rows_with_ranges = with_range_index(
        df, "range", col("key"), range_starts, num_ranges
    )
    range_window = Window.partitionBy("range").orderBy("key")
    rows_with_local_offsets = rows_with_ranges.withColumns(
        {
            "number": row_number().over(range_window) - 1,
            "byte_offset": exclusive_cumsum("size", range_window),
        }
    )
    global_offset = col("bytes_before") + col("byte_offset")
    shard = mul_div_floor(
        2 * global_offset + col("size"), lit(num_shards), 2 * col("total")
    )
    return rows_with_local_offsets.join(broadcast(ranges), "range", "left").withColumns(
        {
            "number": col("rows_before") + col("number"),
            "byte_offset": global_offset,
            "shard": shard.cast("int"),
        }
    )
