"""Tables that are computed from other stored tables, and the jobs that write them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from candlewick.plans.declared import DeclaredTable
from candlewick.session import run_in_parallel, materialize
from candlewick.sources.lake import Lake
from candlewick.sources.merges import insert_new_keys
from candlewick.sources.parquet import ClusteringGuide
from candlewick.sources.run_log import Run
from candlewick.sources.table import Table


@dataclass(frozen=True, kw_only=True)
class DerivedTable(DeclaredTable):
    """A table that `derive` computes from all rows of its `inputs`.

    - `guide` maps the first input to rows with the result's entity keys and times, which are used
      to plan the output files. The result is then computed, shuffled and written only once.
    - `rereads_inputs` is false if `derive` reads its inputs only once.
    - `stripe_rows` is set if `derive` accepts a `stripes` count and range-partitions its result by
      entity key into that many partitions. The window shuffle then also clusters the table. The
      value is the number of rows that a task can sort in memory.
    """

    inputs: tuple[DeclaredTable, ...]
    derive: Callable[..., DataFrame]
    guide: Callable[[DataFrame], DataFrame] = lambda df: df
    rereads_inputs: bool = True
    stripe_rows: int | None = None

    def _read_inputs(self, lake: Lake, summary: dict[str, Any]) -> list[DataFrame]:
        tables = {source.name: source.table(lake) for source in self.inputs}
        summary.update(
            sources={name: table.path for name, table in tables.items()},
            target=self.table(lake).path,
            rows_read={name: table.row_count() for name, table in tables.items()},
        )
        return [table.read() for table in tables.values()]

    def _prepare(
        self, table: Table, input_dfs: list[DataFrame]
    ) -> tuple[DataFrame, ClusteringGuide]:
        """Return the full result and its file plan, computed while `derive` builds its lookups."""
        if not (table.layout.subject or table.layout.time):
            return self.derive(*input_dfs), None
        if self.stripe_rows:
            plan = table.stripe_plan(self.guide(input_dfs[0]), self.stripe_rows)
            return self.derive(*input_dfs, stripes=plan.stripes), plan
        jobs = partial(self.derive, *input_dfs), partial(
            table.file_plan, self.guide(input_dfs[0])
        )
        df, plan = run_in_parallel(table.spark, lambda job: job(), jobs)
        return df, plan


@dataclass(frozen=True, kw_only=True)
class HistoryTable(DerivedTable):
    """An insert-only gold table: each run adds new keys, and published rows never change.

    `catch_up` takes the published rows and the inputs, and derives only the days that have
    unpublished rows, so a daily run does not recompute the full history.
    """

    layer: str = "gold"
    catch_up: Callable[..., DataFrame]

    def update(self, lake: Lake, run: Run) -> Table:
        """Incrementally update the table from its inputs."""
        table = self.table(lake)
        with lake.log.record(self.layer, self.name, run) as summary:
            input_dfs = self._read_inputs(lake, summary)
            rows_before = table.row_count()
            if rows_before:
                df = self.stamped(self.catch_up(table.read(), *input_dfs), run)
                rows_inserted = insert_new_keys(
                    table, materialize(df), self.key
                ).inserted
            else:
                df, plan = self._prepare(table, input_dfs)
                rows_inserted = table.append(self.stamped(df, run), guide=plan)
            summary.update(
                merge_rows_before=rows_before,
                merge_rows_inserted=rows_inserted,
                merge_rows_after=rows_before + rows_inserted,
                rows_compacted=table.compact(),
            )
        return table

    def rebuild(self, lake: Lake, run: Run) -> Table:
        """Overwrite the whole table, so that late-arriving data can revise published rows."""
        table = self.table(lake)
        with lake.log.record(self.layer, self.name, run) as summary:
            df, plan = self._prepare(table, self._read_inputs(lake, summary))
            summary["rows_written"] = table.replace(self.stamped(df, run), guide=plan)
        return table


@dataclass(frozen=True, kw_only=True)
class DashboardTable(DerivedTable):
    """A table that every run overwrites with one folder of plain Parquet, for external tools.

    The run log records that folder and the min and max date of the `dated_by` column, so that a
    stale dashboard can be detected.
    """

    layer: str = "kpi"
    dated_by: str

    def update(self, lake: Lake, run: Run) -> Table:
        """Fully refresh the table from its inputs."""
        table = self.table(lake)
        with lake.log.record(self.layer, self.name, run) as summary:
            df, plan = self._prepare(table, self._read_inputs(lake, summary))
            rows_written = table.replace(df, guide=plan)
            date_bounds = [
                to_date(agg(self.dated_by)).cast("string") for agg in (F.min, F.max)
            ]
            first_date, anchor_date = table.read().agg(*date_bounds).first()
            summary.update(
                rows_written=rows_written,
                data_folder=self.data_folder(lake),
                first_date=first_date,
                anchor_date=anchor_date,
            )
        return table

    def data_folder(self, lake: Lake) -> str | None:
        """Return the folder that holds exactly the current rows; `None` before the first run."""
        return next(iter(self.table(lake).folders_in_use()), None)
