"""Idempotent merges into stored tables, which make jobs safe to rerun.

A table's merge key must determine the subject and time columns of its layout, so that rows with
equal keys are co-located.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from candlewick.operators.merge import filter_new_keys, apply_upsert
from candlewick.operators.slices import Days
from candlewick.session import materialize
from candlewick.sources.table import Table


class InsertCounts(NamedTuple):
    offered: int
    before: int
    inserted: int

    @property
    def after(self) -> int:
        return self.before + self.inserted


def read_overlapping_rows(table: Table, source_df: DataFrame) -> DataFrame:
    """Read the stored rows that match `source_df` on the table layout's subject and date.

    The scan is pruned to the partitions and files that cover those dates, so a very late row adds
    only its own day to the scan rather than every day since.
    """
    subject_col = table.layout.subject
    time_col = table.layout.time
    if not (subject_col or time_col):
        return table.read()
    days = Days.of(source_df, subject_col, time_col)
    return days.select(table.read(days.rows), time_col)


def insert_new_keys(
    table: Table, source_df: DataFrame, key_cols: Sequence[str]
) -> InsertCounts:
    """Insert the rows of `source_df` whose key is not yet in the table.

    Existing rows are never updated, and only the key columns of overlapping rows are read (see
    `read_overlapping_rows`). `source_df` must be unique on `key_cols`. It is evaluated several
    times, so it should be materialized.
    """
    count_before = table.row_count()
    if not count_before:
        inserted_count = table.append(source_df, guide=source_df)
        return InsertCounts(inserted_count, 0, inserted_count)
    source_count = source_df.count()
    inserted_count = (
        table.append(
            filter_new_keys(
                source_df, read_overlapping_rows(table, source_df), key_cols
            )
        )
        if source_count
        else 0
    )
    return InsertCounts(source_count, count_before, inserted_count)


def upsert(
    table: Table,
    source_df: DataFrame,
    key_cols: Sequence[str],
    update: Sequence[str] | None = None,
) -> int:
    """Update rows with matching keys, insert the rest and return the number inserted.

    Only the partitions that `source_df` touches are rewritten.
    """
    count_before = table.row_count()
    if not count_before:
        return table.replace(source_df)
    source_df = materialize(source_df)
    table.rewrite(
        source_df,
        lambda target_df: apply_upsert(target_df, source_df, key_cols, update),
    )
    return table.row_count() - count_before
