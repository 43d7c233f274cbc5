"""Run identifiers and the JSON log that records a summary of every job."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from candlewick.sources.folders import Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A single execution of one or more jobs, all of which share the same run timestamp."""

    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    instant: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if self.instant.tzinfo is None:
            raise ValueError("a run's instant needs a time zone")


class RunLog:
    """Stores one JSON file per job and run under `LAYER/TABLE/YYYY/MM/DD`."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    @contextmanager
    def record(self, layer: str, table: str, run: Run) -> Iterator[dict[str, Any]]:
        """Yield a summary for the job to populate, and log it whether the job succeeds or fails."""
        summary = {
            "layer": layer,
            "table": table,
            "run_id": run.id,
            "run_timestamp_utc": run.instant.astimezone(UTC),
            "status": "FAILED",
        }
        try:
            yield summary
            summary["status"] = "SUCCESS"
        except Exception as error:
            summary["error"] = str(error)
            raise
        finally:
            self._write(f"{layer}/{table}", run, summary)

    def read(self, layer: str = "", schema: str | None = None) -> DataFrame:
        """Read the summaries of one layer, or of all layers. The schema is inferred if omitted."""
        path = f"{self._root}/{layer}"
        return self._spark.read.json(path, schema=schema, recursiveFileLookup=True)

    def _write(self, folder: str, run: Run, summary: dict[str, Any]) -> None:
        # The random suffix preserves a failed attempt's log when a run is retried with the same ID.
        file_name = f"run_{quote(run.id, safe='')}_{uuid.uuid4().hex[:8]}.json"
        path = (
            f"{self._root}/{folder}/{run.instant.astimezone(UTC):%Y/%m/%d}/{file_name}"
        )
        text = json.dumps(summary, default=datetime.isoformat)
        log.info("%s", text)
        try:
            Location(self._spark, path).create_text(text)
        except (OSError, Py4JJavaError, PySparkException) as error:
            log.warning("could not write the run log %s: %s", path, error)
