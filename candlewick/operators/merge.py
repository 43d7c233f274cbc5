"""Key-based deduplication and upserts, implemented as plain DataFrame transformations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct

from candlewick.operators.lookups import prevent_broadcast
from candlewick.operators.ranking import top_n_per_group


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Duplicates are dropped both before and after the shuffle."""
    return top_n_per_group(df, key_cols, order_by, 1, "_place").drop("_place")


def filter_new_keys(
    source_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target. Keys containing a null never match."""
    existing_keys_df = prevent_broadcast(target_df.select(*key_cols))
    return source_df.join(existing_keys_df, list(key_cols), "left_anti").select(
        *source_df.columns
    )


def apply_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Return `target_df` with `source_df`, which must be unique on `key_cols`, upserted into it.

    For matched keys, the `update` columns (default: all) take the source values, including
    nulls. Unmatched source rows are inserted with all their values.
    """
    value_cols = [name for name in target_df.columns if name not in key_cols]
    old_df = target_df.select(*key_cols, struct(*value_cols).alias("old"))
    new_df = source_df.select(*key_cols, struct(*value_cols).alias("new"))

    def merge_column(name: str) -> Column:
        if name in key_cols:
            return col(name)
        precedence = (
            ("new", "old") if update is None or name in update else ("old", "new")
        )
        return coalesce(*precedence)[name].alias(name)

    return old_df.join(new_df, list(key_cols), "full").select(
        *map(merge_column, target_df.columns)
    )
