"""The base definition shared by all tables downstream of bronze."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from candlewick.operators.clustering import TableLayout
from candlewick.sources.lake import Lake
from candlewick.sources.run_log import Run
from candlewick.sources.table import Table


@dataclass(frozen=True, kw_only=True)
class DeclaredTable:
    """A table definition: its location in the lake, its unique `key` and its physical layout."""

    layer: str
    name: str
    key: tuple[str, ...] = ()
    layout: TableLayout = TableLayout()

    @property
    def audit_column(self) -> str:
        return f"{self.layer}_processed_timestamp"

    def table(self, lake: Lake) -> Table:
        return lake.table(self.layer, self.name, self.layout)

    def stamped(self, df: DataFrame, run: Run) -> DataFrame:
        """Add the audit column, which identifies the run that inserted each row."""
        return df.withColumn(self.audit_column, lit(run.instant))
