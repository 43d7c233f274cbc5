"""Run the jobs on a lake, or any query on a lake or an export."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from candlewick.catalog import QUERIES
from candlewick.learning.forecasts import get_backtest_report
from candlewick.plans.gold import GOLD_TABLES
from candlewick.plans.kpi import KPI_TABLES
from candlewick.plans.landing import land_responses
from candlewick.plans.refresh import inventory, refresh, restore
from candlewick.plans.rollback import withdraw_loads
from candlewick.session import build_session
from candlewick.sources.dataset import Dataset
from candlewick.sources.lake import Lake
from candlewick.sources.run_log import Run
from candlewick.streaming import alerts, prices, trending

GOLD_TABLES_BY_NAME = {table.name: table for table in GOLD_TABLES}
STREAMING_JOBS = {
    "candles": prices.update_candles,
    "daily_bars": prices.update_daily_bars,
    "latest_quotes": prices.update_latest_quotes,
    "spike_alerts": alerts.update_spike_alerts,
    "fetch_sessions": alerts.update_fetch_sessions,
    "trending_counts": trending.update_trending_counts,
    "trending_matches": trending.update_trending_matches,
}


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save a Parquet table of API responses as landing files."""
    land_responses(
        Lake(spark, options.root), spark.read.parquet(options.responses), Run()
    )


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a lake from an export's bronze tables and landing files."""
    restore(Lake(spark, options.root), Dataset(spark, options.export))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take new landing files through all layers."""
    run = Run()
    lake = refresh(
        spark, options.root, options.run_id or run.id, run.instant, options.period
    )
    inventory(lake).orderBy("layer", "table_name").show()


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute a gold history, so that late data revises its published rows."""
    GOLD_TABLES_BY_NAME[options.table].rebuild(Lake(spark, options.root), Run())


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take loads of one bronze table back out of all later tables."""
    changes = withdraw_loads(spark, options.root, {options.table: options.loads}, Run())
    changes.groupBy("table_name", "action").count().show()


def _dashboards(spark: SparkSession, options: argparse.Namespace) -> None:
    """Name the folder of plain Parquet that holds each dashboard's current rows."""
    for dashboard in KPI_TABLES:
        print(
            dashboard.name,
            dashboard.data_folder(Lake(spark, options.root)) or "unpublished",
        )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Let a live table catch up with the bronze tables."""
    table = STREAMING_JOBS[options.table](Lake(spark, options.root))
    print(f"{table.path}: {table.row_count()} rows")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query, and show its first rows or write all of them."""
    rows = QUERIES[options.name](spark, options.folder)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show()
    if report := get_backtest_report(rows):
        print(report)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def command(action: Callable, *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        for argument in arguments:
            added.add_argument(argument)
        return added

    command(_land, "root", "responses")
    command(_restore, "root", "export")
    refreshing = command(_refresh, "root")
    refreshing.add_argument("--run-id")
    refreshing.add_argument(
        "--period", choices=["day", "week", "month", "year"], default="month"
    )
    command(_rebuild, "root").add_argument("table", choices=GOLD_TABLES_BY_NAME)
    command(_withdraw, "root", "table").add_argument(
        "loads",
        nargs="+",
        type=datetime.fromisoformat,
        help="load times with their time zone",
    )
    command(_dashboards, "root")
    command(_stream, "root").add_argument("table", choices=STREAMING_JOBS)
    query = command(_query, "folder")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        purposes = {
            name: " ".join(query.__doc__.split()) for name, query in QUERIES.items()
        }
        print("\n".join(f"{name:28} {purpose}" for name, purpose in purposes.items()))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("candlewick").setLevel(logging.INFO)
    options.action(build_session(), options)
