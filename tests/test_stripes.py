"""Test results that are computed in key-range partitions (stripes) and written without reshuffling."""

import re
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    format_string,
    lag,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    when,
)

from candlewick.operators import series
from candlewick.operators.clustering import FilePlan, TableLayout
from tests.comparison import assert_rows_equal


@pytest.fixture
def points(spark):
    row_id = col("id")
    key = when(row_id % 2 == 0, "c20").otherwise(format_string("c%02d", row_id % 41))
    return spark.range(4000).select(
        key.alias("key"),
        timestamp_seconds((row_id - 2000) * 1800).alias("time"),
        (row_id % 97 / 4).alias("price"),
        row_id,
    )


@pytest.mark.parametrize(
    ("chunk_rows", "most_named"), [(20_000, 99), (100, 99), (100, 2)]
)
def test_range_partitioned_trailing_means_match_window_functions(
    points, monkeypatch, chunk_rows, most_named
):
    monkeypatch.setattr(series, "CHUNK_ROWS", chunk_rows)
    monkeypatch.setattr(series, "MAX_NAMED_SERIES", most_named)
    window_days = {"day": 1, "month": 30}
    key_window = Window.partitionBy("key").orderBy(unix_seconds("time"))
    expected_df = points.select(
        "*",
        *[
            avg("price").over(key_window.rangeBetween(-n * 86400, 0))
            for n in window_days.values()
        ],
        lag("price").over(key_window),
    )
    means_df = series.with_trailing_means(
        points, "key", "time", "price", window_days, "last", stripes=6
    )
    assert_rows_equal(means_df, expected_df)

    partition_stats_df = means_df.groupBy(spark_partition_id()).agg(
        F.min("key"), F.max("key"), count("day")
    )
    partition_stats = sorted(partition_stats_df.collect())
    assert all(lower[2] <= upper[1] for lower, upper in pairwise(partition_stats))
    assert (max(stats[3] for stats in partition_stats) < 2000) == (chunk_rows < 2000)


def test_short_series_need_one_shuffle_plus_daily_total_shuffles(points, capsys):
    series.with_trailing_means(
        points, "key", "time", "price", {"week": 7}, stripes=3
    ).explain()
    exchanges = re.findall(r"Exchange (\w+)", capsys.readouterr().out)
    # The daily totals are shuffled by day and then by series.
    assert exchanges == ["rangepartitioning", "hashpartitioning", "hashpartitioning"]


def test_range_partitions_are_written_compressed_without_reshuffling(
    points, lake, monkeypatch
):
    monkeypatch.delattr(FilePlan, "deal")
    layout = TableLayout("key", "time", files_per_write=16, smallest_file_rows=100)
    table = lake.table("gold", "points", layout)
    plan = table.stripe_plan(points, stripe_rows=400)
    assert plan.stripes == 10
    assert (
        table.append(points.repartitionByRange(plan.stripes, "key"), guide=plan) == 4000
    )
    assert_rows_equal(table.read(), points)
    file_metadata = [
        pq.read_metadata(urlparse(file).path) for file in table.read().inputFiles()
    ]
    assert max(metadata.num_rows for metadata in file_metadata) <= 4000 / 16
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}
