import json

import pyarrow.parquet as pq
import pytest

from candlewick import cli
from candlewick.sources.feeds import FEEDS
from tests.builders import (
    timestamp_at,
    chart,
    landing_files,
    totals,
    write_export,
)
from tests.comparison import run_sql_to_pandas


def copy_export_with_landing_files_loaded(data_dir, output_dir):
    """Copy an export, appending its landing files to the bronze tables as the latest load."""
    envelopes_by_feed = {
        feed: pq.read_table(f"{data_dir}/{feed.table}.parquet").to_pylist()
        for feed in FEEDS
    }
    files = run_sql_to_pandas(data_dir, "classified_files").query(
        "status in ('ok', 'broken')"
    )
    for feed, envelopes in envelopes_by_feed.items():
        for file in files[files.feed == feed.name].itertuples():
            fields = json.loads(file.content) if file.status == "ok" else {}
            envelopes.append(
                {
                    **fields,
                    "source_file_path": file.file_path,
                    "bronze_loaded_at": timestamp_at(9000),
                }
            )
    return write_export(output_dir, envelopes_by_feed)


def test_cli_lists_and_runs_queries(spark, small_data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "latest_batch" in capsys.readouterr().out
    cli.main(
        ["query", small_data_dir, "latest_batch", "--output", str(tmp_path / "out")]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.count() == len(run_sql_to_pandas(small_data_dir, "latest_batch"))
