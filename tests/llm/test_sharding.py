import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from candlewick.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_df, with_conflicting_columns


def test_shards_are_contiguous_balanced_and_complete_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    rows = [(rng.randrange(300), "é" * rng.randrange(200)) for _ in range(400)]
    rows += [(7, f"hot key {i}") for i in range(300)]
    rows += [(None, None), (None, "no id"), (5, ""), *[(8, "repeated")] * 20]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "key", "range", "row", "Shard"
    )
    stored_df = write_shards(assign_shards(docs_df, 9), str(tmp_path / "shards"))
    assert_rows_equal(
        stored_df.select("doc_id", "text", "key"), [(*row, "mine") for row in rows]
    )

    sorted_rows = stored_df.orderBy("shard", "slot").collect()
    sizes = [len((row.text or "").encode()) + 16 for row in sorted_rows]
    assert [row.size for row in sorted_rows] == sizes
    assert [row.byte_offset for row in sorted_rows] == [0, *accumulate(sizes)][:-1]
    ids = [-1 if row.doc_id is None else row.doc_id for row in sorted_rows]
    assert ids == sorted(ids)
    shards = [
        list(shard_rows)
        for _, shard_rows in groupby(sorted_rows, lambda row: row.shard)
    ]
    assert [shard_rows[0].shard for shard_rows in shards] == list(range(9))
    for shard_rows in shards:
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 9) <= max(sizes)

    assert_rows_equal(
        assign_shards(docs_df.repartition(7), 9).select(stored_df.columns), stored_df
    )


def test_heavily_duplicated_rows_avoid_skew_and_preserve_columns(spark):
    rows = [(doc_id, "text", 0.5) for doc_id in range(1000)]
    rows += (
        [(7, "same", 0.5)] * 8000 + [(7, "same", None)] * 997 + [(7, "same", 1.5)] * 3
    )
    docs_df = make_df(spark, rows, "doc_id long, text string, score double").selectExpr(
        "*", "map('a', score) AS content", "parse_json('[1]') AS copies"
    )
    assigned_df = assign_shards(docs_df, 10)
    assert_rows_equal(assigned_df.select("doc_id", "text", "content.a"), rows)
    assert_rows_equal(
        assigned_df.select("shard", "slot"), [divmod(n, 1000) for n in range(len(rows))]
    )

    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    try:
        partition_counts_df = assigned_df.groupBy(spark_partition_id()).agg(
            count_distinct("byte_offset")
        )
        assert max(row[1] for row in partition_counts_df.collect()) < len(rows) / 2
    finally:
        spark.conf.unset(conf_key)


def test_oversized_document_leaves_adjacent_shards_empty(spark):
    assigned_df = assign_shards(
        make_df(spark, [(1, "a"), (2, "b" * 3_000_000), (3, "c")]), 5
    )
    assert_rows_equal(
        assigned_df.select("doc_id", "shard", "slot"), [(1, 0, 0), (2, 2, 0), (3, 4, 0)]
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark, tmp_path):
    assert write_shards(
        assign_shards(make_df(spark, []), 3), str(tmp_path / "shards")
    ).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(make_df(spark, []), 0)
