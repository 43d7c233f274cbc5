"""Lookup join helpers. A table is only broadcast if its size is bounded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from candlewick.session import materialize

MAX_BROADCAST_BYTES = 64 * 2**20


def attach_latest_row(
    df: DataFrame, lookup_df: DataFrame, order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add `columns` from the latest `lookup_df` row to every row, or nulls if there is none."""
    latest_row = lookup_df.agg(max_by(struct(*columns), order_col)).scalar()
    return df.withColumn("_latest", latest_row).select(*df.columns, "_latest.*")


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a join side that grows with the data, and add a broadcast hint if it is small.

    Measuring it up front avoids shuffling the other side. A larger lookup falls back to a
    shuffle join, where Spark splits skewed partitions.
    """
    observation = Observation()
    size_bytes = zeroifnull(F.sum(octet_length(to_json(struct(*lookup_df.columns)))))
    lookup_df = materialize(lookup_df.observe(observation, size_bytes.alias("bytes")))
    return broadcast(lookup_df) if observation.get["bytes"] <= max_bytes else lookup_df


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a join side that grows with the data is not broadcast.

    Spark relies on file sizes, which underestimate well-compressed keys and exploded arrays.
    """
    return df.hint("merge")


def flag_members(
    df: DataFrame, members_df: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null flag for whether the row's key is in `members_df`, whose keys must be unique."""
    joined_df = df.join(
        members_df.select(*key_cols, lit(True).alias(flag_col)), list(key_cols), "left"
    )
    return joined_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))
