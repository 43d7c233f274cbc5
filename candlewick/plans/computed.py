"""Read or compute any silver, gold or dashboard table for a data directory.

If the table exists in the lake, it is read directly. Otherwise it is computed from bronze, giving
the rows that the jobs would store, without quality gates or cursors. The audit column is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from candlewick.plans.derived import DerivedTable
from candlewick.plans.silver import SilverTable
from candlewick.session import materialize
from candlewick.sources.dataset import Dataset


def _read_stored_table(
    dataset: Dataset, table: SilverTable | DerivedTable
) -> DataFrame | None:
    if dataset.lake and table.table(dataset.lake).exists():
        return table.table(dataset.lake).read().drop(table.audit_column)
    return None


def computed(
    spark: SparkSession, data_dir: str, table: SilverTable | DerivedTable
) -> DataFrame:
    """Return the table's rows without materializing the result, for callers that read it once."""
    dataset = Dataset(spark, data_dir)
    if (stored_df := _read_stored_table(dataset, table)) is not None:
        return stored_df
    if isinstance(table, SilverTable):
        return table.rows(dataset.bronze(table.feed))
    read_input = reusable if table.rereads_inputs else computed
    return table.derive(
        *[read_input(spark, data_dir, source) for source in table.inputs]
    )


def reusable(
    spark: SparkSession, data_dir: str, table: SilverTable | DerivedTable, *values: str
) -> DataFrame:
    """Return the table's rows, materialized unless already stored, so repeated reads are cheap.

    If `values` are given, only those columns and the key columns are selected.
    """
    stored_df = _read_stored_table(Dataset(spark, data_dir), table)
    columns = [*table.key, *values] if values else ["*"]
    if stored_df is not None:
        return stored_df.select(*columns)
    return materialize(computed(spark, data_dir, table).select(*columns))
