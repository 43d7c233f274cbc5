"""Directory structure of the data lake under a single root path."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.nested import conform_to_schema
from candlewick.operators.clustering import TableLayout
from candlewick.session import new_scratch_folder
from candlewick.sources.cursors import CursorStore, ExcludedLoads
from candlewick.sources.feeds import Feed
from candlewick.sources.landing_zone import LandingZone
from candlewick.sources.run_log import RunLog
from candlewick.sources.schemas import SchemaStore
from candlewick.sources.table import Table


class Lake:
    """The landing zone, tables (`ROOT/LAYER/NAME`) and control metadata of one deployment.

    `period` and `file_sizes` override the corresponding fields of each table's `TableLayout`. An
    existing table keeps the partition period it was created with.
    """

    def __init__(
        self, spark: SparkSession, root: str, period: str = "month", **file_sizes: int
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._period = period
        self._file_sizes = file_sizes
        self.landing = LandingZone(spark, f"{self.root}/landing")
        self.cursors = CursorStore(spark, f"{self.root}/control/bronze_watermarks")
        self.withdrawn = ExcludedLoads(spark, f"{self.root}/control/withdrawn_loads")
        self.schemas = SchemaStore(spark, f"{self.root}/control/schemas")
        self.log = RunLog(spark, f"{self.root}/logs")

    @classmethod
    def scratch(cls, spark: SparkSession, **file_sizes: int) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_folder(spark), **file_sizes)

    def table(
        self, layer: str, name: str, layout: TableLayout = TableLayout()
    ) -> Table:
        layout = replace(
            layout, period=layout.period and self._period, **self._file_sizes
        )
        return Table(self.spark, f"{self.root}/{layer}/{name}", layout)

    def bronze(self, feed: Feed) -> Table:
        return self.table("bronze", feed.table, feed.layout)

    def envelopes(self, feed: Feed) -> DataFrame:
        """Read a feed's bronze rows, conformed to its declared schema. Empty before the first load."""
        table = self.bronze(feed)
        schema = feed.bronze_schema()
        return conform_to_schema(
            table.read() if table.exists() else self.spark.range(0), schema
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.root}/control/streams/{stream_name}"
