"""Test the operators that split large groups against brute-force results over whole groups."""

import random
import statistics
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc_nulls_last,
    lag,
    rank,
    row_number,
    unix_seconds,
)

from candlewick.operators import series, similarity
from candlewick.operators.asof import asof_join
from candlewick.operators.components import connected_components
from candlewick.operators.merge import filter_new_keys, apply_upsert
from candlewick.operators.quality import (
    DropRateError,
    QualityError,
    check_drop_rate,
    require_columns,
)
from candlewick.operators.ranking import (
    exact_median,
    build_value_distribution,
    with_rank,
)
from candlewick.operators.slices import filter_trailing_days
from candlewick.session import create_local_dataframe
from tests.builders import timestamp_at, to_local_naive, date_at
from tests.comparison import assert_rows_equal


def series_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(scope="module")
def points(spark):
    """Return three time series: a long one with bursts and gaps, a daily one and a single row."""
    rng = random.Random(3)
    intervals = rng.choices(
        [1, 60, 3600, 86400, 40 * 86400], [300, 300, 80, 10, 1], k=3000
    )
    timestamps_by_key = {
        "hot": [timestamp_at(seconds=int(second)) for second in np.cumsum(intervals)],
        "daily": [timestamp_at(days=n) for n in range(45)],
        "lone": [timestamp_at(days=-30000)],
    }
    rows = [
        (key, time, rng.uniform(0, 9), rng.choice([None, 0, 7, 2**62, 123456789012]))
        for key, timestamps in timestamps_by_key.items()
        for time in timestamps
    ]
    return create_local_dataframe(
        spark, rows, "key string, time timestamp, price double, volume bigint"
    )


@pytest.mark.parametrize(
    ("chunk_rows", "behind", "ahead"),
    [(200, 1, 0), (30, 0, 1), (50, 168, 0), (100, 3, 10)],
)
def test_chunked_window_matches_unchunked_window(
    points, monkeypatch, chunk_rows, behind, ahead
):
    monkeypatch.setattr(series, "CHUNK_ROWS", chunk_rows)

    def with_rolling_sum(df, window):
        return df.withColumn(
            "total", F.sum("price").over(window.rowsBetween(-behind, ahead))
        )

    chunked_df = series.apply_series_window(
        points, "key", "time", with_rolling_sum, behind, ahead
    )
    assert_rows_equal(chunked_df, with_rolling_sum(points, series_window()))


@pytest.mark.parametrize(
    "exceeded_limit", [None, "MAX_NAMED_SERIES", "MAX_BROADCAST_ROWS"]
)
def test_chunking_bounds_window_partition_size(points, monkeypatch, exceeded_limit):
    monkeypatch.setattr(series, "CHUNK_ROWS", 100)
    if exceeded_limit:
        monkeypatch.setattr(series, exceeded_limit, 2)

    def with_row_number_and_lag(df, window):
        return df.withColumns(
            {"seen": row_number().over(window), "lag": lag("price").over(window)}
        )

    chunked_df = series.apply_series_window(
        points, "key", "time", with_row_number_and_lag, behind=1
    )
    assert chunked_df.agg(F.max("seen")).first()[0] < 300
    assert_rows_equal(
        chunked_df.drop("seen"),
        with_row_number_and_lag(points, series_window()).drop("seen"),
    )


def test_rolling_mean_is_correct_when_running_total_exceeds_int64(points):
    expected = points.withColumn(
        "mean", avg("volume").over(series_window().rowsBetween(-3, 0))
    )
    assert_rows_equal(
        series.with_rolling_mean(points, series_window(), "volume", 3, "mean"), expected
    )


def test_running_max_carries_across_days(points):
    expected = points.withColumn("peak", F.max("price").over(series_window()))
    assert_rows_equal(
        series.with_running_max(points, "key", "time", col("price"), "peak"), expected
    )


def test_trailing_means_match_range_frames(points):
    window_days = {"day": 1, "week": 7, "month": 30}
    range_window = Window.partitionBy("key").orderBy(unix_seconds("time"))
    expected = points.select(
        "*",
        *[
            avg("price").over(range_window.rangeBetween(-n * 86400, 0))
            for n in window_days.values()
        ],
        lag("price").over(series_window()),
    )
    assert_rows_equal(
        series.with_trailing_means(points, "key", "time", "price", window_days, "last"),
        expected,
    )


def test_trailing_mean_includes_frame_start_and_ignores_expired_outlier(spark):
    rows = [
        ("a", timestamp_at(), 1e30),
        ("a", timestamp_at(days=7), 20.0),
        ("a", timestamp_at(days=7, seconds=1), 30.0),
    ]
    df = create_local_dataframe(spark, rows, "key string, time timestamp, close double")
    means_df = series.with_trailing_means(df, "key", "time", "close", {"mean": 7})
    assert [row.mean for row in means_df.orderBy("time").collect()] == [
        1e30,
        5e29,
        25.0,
    ]


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(5)
    edge_values = [None, 0.0, -0.0, 1.0, -1.0, 5e-324, -5e-324, 1e300, -1e300]
    rows = [
        (rng.randrange(3), rng.choice([rng.gauss(0, 3), *edge_values]))
        for _ in range(900)
    ]
    rows += [(3, rng.gauss(0, 3)) for _ in range(500)] + [
        (4, None),
        (5, 2.0),
        (5, 3.0),
        (6, 1.0),
    ]
    return create_local_dataframe(spark, rows, "key int, value double")


def test_rank_matches_window_rank(values):
    window = Window.partitionBy("key").orderBy(desc_nulls_last("value"))
    expected = values.withColumn("rank", rank().over(window))
    assert_rows_equal(with_rank(values, ["key"], "value", "rank"), expected)


def test_medians_are_exact(values):
    groups = values.groupBy("key").agg(collect_list("value")).collect()
    expected = [
        (key, statistics.median(non_null) if non_null else None)
        for key, non_null in groups
    ]
    medians_df = (
        build_value_distribution(values, ["key"], "value")
        .groupBy("key")
        .agg(exact_median("value"))
    )
    assert_rows_equal(medians_df, expected)


@pytest.mark.parametrize(("hours", "forward"), [(2, False), (2, True), (60, False)])
def test_asof_join_finds_nearest_row_within_tolerance(spark, hours, forward):
    rng = random.Random(7)
    left = [
        (rng.choice("abc"), timestamp_at(hours=rng.randrange(400))) for _ in range(400)
    ]
    right = sorted(
        {(rng.choice("ab"), timestamp_at(hours=rng.randrange(300))) for _ in range(150)}
    )

    def find_nearest(key, time):
        time_by_gap = {
            (right_time - time) * (1 if forward else -1): right_time
            for k, right_time in right
            if k == key
        }
        valid_gaps = [
            gap for gap in time_by_gap if timedelta(0) <= gap <= timedelta(hours=hours)
        ]
        return to_local_naive(time_by_gap[min(valid_gaps)]) if valid_gaps else None

    joined_df = asof_join(
        create_local_dataframe(spark, left, "key string, asked timestamp"),
        create_local_dataframe(spark, right, "key string, found timestamp"),
        "key",
        "asked",
        "found",
        hours * 3600,
        forward,
    )
    assert_rows_equal(
        joined_df,
        [(key, to_local_naive(time), find_nearest(key, time)) for key, time in left],
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain_nodes = [*random.Random(1).sample(range(200), 200), *range(10_000, 30_000)]
    star_edges = [(1999, leaf) for leaf in range(1000, 1500)]
    cycle_edges = [(3001, 3002), (3002, 3003), (3003, 3001), (3001, 3002), (4000, 4000)]
    components_df = connected_components(
        create_local_dataframe(
            spark, [*pairwise(chain_nodes), *star_edges, *cycle_edges], "a int, b int"
        )
    )
    expected = [(node, 0) for node in chain_nodes if node] + [
        (3002, 3001),
        (3003, 3001),
    ]
    assert_rows_equal(
        components_df, expected + [(node, 1000) for node in [*range(1001, 1500), 1999]]
    )


def test_cosine_pairs_have_high_recall_and_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_ROWS", 7)
    noise = np.random.default_rng(2).standard_normal
    base_vectors = noise((300, 31))
    near_threshold = base_vectors[:150] + 0.3 * noise((150, 31))
    vectors = np.vstack(
        [base_vectors, near_threshold, *[base_vectors[:2]] * 20, base_vectors[:1] * 3]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    true_pairs = {
        pair
        for pair in combinations(range(len(unit_vectors)), 2)
        if cosines[pair] >= 0.95
    }

    df = create_local_dataframe(
        spark, list(enumerate(vectors.tolist())), "id int, vector array<double>"
    )
    matches = similarity.find_cosine_pairs(df, 31, 0.95).collect()
    pairs = {(a, b) for a, b, _ in matches}
    assert len(pairs) == len(matches) >= 0.99 * len(true_pairs)
    assert pairs <= true_pairs
    assert all(value == pytest.approx(cosines[a, b]) for a, b, value in matches)


def test_key_is_new_unless_all_key_columns_match(spark):
    target_df = create_local_dataframe(
        spark, [("a", 1), (None, 1)], "coin string, day int"
    )
    source_df = create_local_dataframe(
        spark, [("a", 1), ("a", 2), ("b", 1), (None, 1)], "coin string, day int"
    )
    assert_rows_equal(
        filter_new_keys(source_df, target_df, ["coin", "day"]),
        [("a", 2), ("b", 1), (None, 1)],
    )
    assert_rows_equal(filter_new_keys(source_df, target_df, ["day"]), [("a", 2)])


def test_upsert_updates_only_listed_columns(spark):
    schema = "key int, price double, origin string"
    target_df = create_local_dataframe(spark, [(1, 1.0, None), (2, 2.0, "old")], schema)
    source_df = create_local_dataframe(
        spark, [(1, None, "new"), (3, 3.0, "new")], schema
    )
    merged_df = apply_upsert(target_df, source_df, ["key"], update=["price"])
    assert_rows_equal(merged_df, [(1, None, None), (2, 2.0, "old"), (3, 3.0, "new")])


def test_trailing_days_filter_includes_both_endpoints(spark):
    dates_df = create_local_dataframe(
        spark, [(date_at(n),) for n in range(40)], "date date"
    )
    assert_rows_equal(
        filter_trailing_days(dates_df, "date", 30),
        [(date_at(n),) for n in range(9, 40)],
    )


@pytest.mark.parametrize(("after", "limit"), [(90, 0.30), (60, 0.40)])
def test_drop_rate_within_limit_passes(after, limit):
    check_drop_rate("quotes", 100, after, limit)


@pytest.mark.parametrize(("after", "limit"), [(65, 0.30), (59, 0.40)])
def test_drop_rate_above_limit_raises(after, limit):
    with pytest.raises(DropRateError, match=f"dropped {100 - after} of 100"):
        check_drop_rate("quotes", 100, after, limit)


def test_drop_rate_check_only_warns_on_empty_batch(caplog):
    check_drop_rate("quotes", 0, 0)
    assert "no rows" in caplog.text


def test_missing_columns_are_reported_in_sorted_order(spark):
    df = spark.sql("SELECT 1 AS coin_id, 2 AS Payload")
    require_columns("quotes", df, ["coin_id"])
    with pytest.raises(QualityError, match="cap, payload$"):
        require_columns("quotes", df, ["payload", "coin_id", "cap"])
