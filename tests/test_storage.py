from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    lit,
    timestamp_seconds,
    when,
)

from candlewick.operators.clustering import TableLayout
from candlewick.session import (
    create_local_dataframe,
    new_scratch_folder,
    get_shared_folder,
)
from candlewick.sources.folders import VersionedDocument, work_folder
from candlewick.sources.lake import Lake
from candlewick.sources.landing_zone import LandingZone
from candlewick.sources.merges import insert_new_keys, read_overlapping_rows, upsert
from candlewick.sources.run_log import Run, RunLog
from candlewick.sources.table import COMPACTION_WRITE_THRESHOLD, MicroBatch
from tests.builders import timestamp_at, to_local_naive, date_at, landing_files
from tests.comparison import assert_rows_equal

PRICES_SCHEMA = "coin string, date date, price double"


def get_min_max_per_file(table, column):
    values_per_file = (
        pq.read_table(urlparse(file).path)[column].to_pylist()
        for file in table.read().inputFiles()
    )
    return [(min(values), max(values)) for values in values_per_file]


def test_table_path_includes_layer_and_run_ids_are_unique(lake):
    assert (
        lake.table("silver", "market_snapshot").path
        == f"{lake.root}/silver/market_snapshot"
    )
    assert len(Run().id) == 36 and Run().id != Run().id


def test_reading_missing_table_raises(lake):
    table = lake.table("gold", "nothing")
    assert not table.exists() and table.row_count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_table_preserves_schema(spark, lake):
    table = lake.table("gold", "empty", TableLayout("id"))
    table.append(spark.range(0))
    assert (
        table.read().dtypes == [("id", "bigint")]
        and table.compact(crowded_writes=1) == 0
    )


def test_append_evolves_schema_with_new_fields_and_wider_types(spark, lake):
    table = lake.table("bronze", "drifting")
    table.append(spark.sql("SELECT array(named_struct('cap', 1L)) AS items"))
    table.append(
        spark.sql(
            "SELECT 'eu' AS region, array(named_struct('max', 2L, 'cap', 1.5D)) AS items"
        )
    )
    expected = [([(1.0, None)], None), ([(1.5, 2)], "eu")]
    assert table.read().orderBy("region").collect() == expected
    assert table.compact(crowded_writes=2) == 2
    assert table.read().orderBy("region").collect() == expected


def test_replace_accepts_dataframe_derived_from_same_table(spark, lake):
    table = lake.table("kpi", "numbers")
    table.replace(spark.range(3))
    original_df = table.read()
    assert (
        table.replace(
            original_df.filter("id > 0").select((col("id") * 2).alias("double"))
        )
        == 2
    )
    assert_rows_equal(table.read().select("double"), [(2,), (4,)])
    assert original_df.count() == 3


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table("kpi", "numbers")
    table.replace(spark.range(3))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert_rows_equal(table.read(), spark.range(3))


def test_append_is_idempotent_per_micro_batch(spark, lake):
    table = lake.table("bronze", "numbers")
    batches = [
        MicroBatch("one", 0),
        MicroBatch("one", 0),
        MicroBatch("one", 1),
        MicroBatch("other", 0),
    ]
    assert [table.append(spark.range(2), batch) for batch in batches] == [2, 0, 2, 2]


def test_publishing_existing_version_raises(spark, tmp_path):
    document = VersionedDocument(spark, str(tmp_path))
    document.publish(1, "first")
    with pytest.raises(FileExistsError):
        document.publish(1, "second")
    assert document.latest() == (1, "first")


@pytest.mark.parametrize("loose", [False, True])
def test_clustering_on_write_or_compaction_enables_file_skipping_on_both_columns(
    spark, lake, loose
):
    row_id = col("id")
    df = spark.range(200_000).select(
        when(row_id % 3 == 0, "hot")
        .otherwise(format_string("c%03d", row_id % 499))
        .alias("coin"),
        timestamp_seconds(row_id).alias("time"),
    )
    table = lake.table("silver", "points", TableLayout("coin", "time", file_rows=5_000))
    table.append(df.repartition(100), loose=loose)
    assert table.compact() == (200_000 if loose else 0)
    row_counts = [
        pq.read_metadata(urlparse(file).path).num_rows
        for file in table.read().inputFiles()
    ]
    assert max(row_counts) < 5_500

    assert table.read().exceptAll(df).isEmpty() and table.row_count() == 200_000
    for column in ("coin", "time"):
        ranges = get_min_max_per_file(table, column)
        lookup_value = sorted(low for low, _ in ranges)[len(ranges) // 3]
        assert 16 < len(ranges) < 60
        assert (
            sum(low <= lookup_value <= high for low, high in ranges) < len(ranges) / 2
        )


def make_daily_prices(spark, lake):
    """Create a table of daily prices for ten coins over the 400 days before the base date."""
    table = lake.table("silver", "prices", TableLayout("coin", "date"))
    date = lit(date_at(-1)) - (col("id") / 10).cast("int")
    coin = (col("id") % 10).cast("string")
    table.append(
        spark.range(4000).select(coin, date, lit(1.0)).toDF("coin", "date", "price")
    )
    return table


def test_compaction_merges_small_appends_without_rewriting_other_partitions(
    spark, lake
):
    table = make_daily_prices(spark, lake)
    original_folders = table.folders_in_use()
    for day in range(COMPACTION_WRITE_THRESHOLD):
        assert table.compact() == 0
        table.append(
            create_local_dataframe(spark, [("1", date_at(day), 2.0)], PRICES_SCHEMA)
        )
    assert table.compact() == COMPACTION_WRITE_THRESHOLD
    assert table.folders_in_use()[:-1] == original_folders
    assert (
        table.read().count() == table.row_count() == 4000 + COMPACTION_WRITE_THRESHOLD
    )


def test_table_keeps_original_partition_granularity(spark, lake):
    layout = TableLayout("coin", "date")
    df = create_local_dataframe(
        spark, [("a", date_at(day), 1.0) for day in range(3)], PRICES_SCHEMA
    )
    Lake(spark, lake.root, "day").table("gold", "prices", layout).append(df)
    table = lake.table("gold", "prices", layout)
    table.replace(df)
    assert len(table.folders_in_use()) == 3
    assert table.read(df.limit(1)).count() == 1


def test_read_overlapping_rows_prunes_to_batch_dates(spark, lake):
    table = make_daily_prices(spark, lake)
    batch = [("1", date_at(0), 2.0), ("1", date_at(-1), 2.0), ("2", date_at(-365), 2.0)]
    overlapping_df = read_overlapping_rows(
        table, create_local_dataframe(spark, batch, PRICES_SCHEMA)
    )
    assert_rows_equal(
        overlapping_df, [("1", date_at(-1), 1.0), ("2", date_at(-365), 1.0)]
    )
    assert (len(overlapping_df.inputFiles()), len(table.read().inputFiles())) == (2, 14)


def test_insert_new_keys_matches_existing_keys_across_many_sparse_dates(spark, lake):
    batch_df = create_local_dataframe(
        spark, [("3", date_at(-7 * n), 2.0) for n in range(50)], PRICES_SCHEMA
    )
    assert insert_new_keys(
        make_daily_prices(spark, lake), batch_df, ["coin", "date"]
    ) == (50, 4000, 1)


def test_insert_new_keys_skips_existing_keys_and_inserts_late_rows(spark, lake):
    table = lake.table("silver", "quotes")
    key_columns = ["coin", "date"]
    insert_new_keys(
        table,
        create_local_dataframe(spark, [("a", date_at(0), 1.0)], PRICES_SCHEMA),
        key_columns,
    )
    batch_df = create_local_dataframe(
        spark, [("a", date_at(0), 2.0), ("a", date_at(-365), 3.0)], PRICES_SCHEMA
    )
    assert insert_new_keys(table, batch_df, key_columns) == (2, 1, 1)
    assert insert_new_keys(table, batch_df, key_columns) == (2, 2, 0)
    assert insert_new_keys(table, batch_df.limit(0), key_columns) == (0, 2, 0)
    assert_rows_equal(table.read(), [("a", date_at(0), 1.0), ("a", date_at(-365), 3.0)])


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    table = make_daily_prices(spark, lake)
    original_files = set(table.read().inputFiles())
    updates = [("5", date_at(-100), 2.0), ("5", date_at(3), 2.0)]
    updates_df = create_local_dataframe(spark, updates, PRICES_SCHEMA)
    assert [upsert(table, updates_df, ["coin", "date"]) for _ in range(2)] == [1, 0]

    assert len(original_files - set(table.read().inputFiles())) == 1
    assert_rows_equal(table.read().filter("price = 2"), updates)
    assert table.read().count() == table.row_count() == 4001


def test_cursors_only_move_forward(lake):
    assert lake.cursors.get("candles") is None
    for loaded_at, now in [
        (timestamp_at(2), timestamp_at(10)),
        (timestamp_at(1), timestamp_at(11)),
        (timestamp_at(2), timestamp_at(12)),
        (None, timestamp_at(13)),
    ]:
        lake.cursors.advance("candles", loaded_at, now)
    assert lake.cursors.get("candles") == timestamp_at(2)
    assert lake.cursors.get("quotes") is None
    assert lake.cursors.table.read().collect() == [
        ("candles", to_local_naive(timestamp_at(2)), to_local_naive(timestamp_at(10)))
    ]


def test_run_log_records_every_attempt(lake):
    run = Run("nightly/1", timestamp_at())
    with pytest.raises(KeyError), lake.log.record("gold", "quotes", run):
        raise KeyError("lost")
    with lake.log.record("gold", "quotes", run) as summary:
        summary["rows"] = 3
    assert_rows_equal(
        lake.log.read().select("status", "rows"), [("FAILED", None), ("SUCCESS", 3)]
    )
    assert (
        len(list(Path(lake.root, "logs/gold/quotes/2025/04/01").glob("run_nightly*")))
        == 2
    )


def test_unwritable_run_log_warns_without_raising(spark, tmp_path, caplog):
    (tmp_path / "file").touch()
    with RunLog(spark, str(tmp_path / "file")).record("gold", "quotes", Run()):
        pass
    assert "could not write the run log" in caplog.text


def test_landing_zone_round_trips_special_file_names_without_path_traversal(
    spark, tmp_path
):
    names = [
        "a/_b.json",
        "a/.c/d e+f%41.json",
        "../../x.json",
        "/y.json",
        "é:[1]=*.json",
    ]
    names += [f"{'币' * 30}/{'._é' * 60}.json", "x" * 475 + ".json"]
    contents = {name: f"text of {name}" for name in names}
    zone = LandingZone(spark, str(tmp_path / "one two" / "zone"))
    assert zone.save(landing_files(spark, contents | {"a/b/c/d/empty.gz": ""})) == 8
    Path(zone.root, "a/b/_put here by hand.json").write_text("{}")

    assert_rows_equal(zone.read(), list(contents.items()))
    skipped_files = [("a/b/c/d/empty.gz", ""), ("a/b/_put here by hand.json", None)]
    assert_rows_equal(
        zone.read_everything().drop("modified_at"), [*contents.items(), *skipped_files]
    )
    assert all(
        file.is_relative_to(zone.root) for file in tmp_path.rglob("*") if file.is_file()
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert new_scratch_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_work_folder_is_removed_on_failure(spark):
    with pytest.raises(KeyError), work_folder(spark) as folder:
        spark.range(3).write.parquet(f"{folder}/rows")
        raise KeyError
    assert Path(folder).parent.exists() and not Path(folder).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
