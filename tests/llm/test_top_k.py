import math

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm import top_k
from candlewick.llm.top_k import quantise_vector, top_inner_products
from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_df, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    expected = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return expected


def generate_vectors(kind):
    rng = np.random.default_rng(1)
    directions = rng.standard_normal((3000, 3 if kind == "one length" else 12))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    vectors = {
        "one length": 1000 * directions,
        "many lengths": 100 * directions * rng.lognormal(0, 1.5, (3000, 1)),
        "ties": np.rint(1.2 * directions),
    }[kind]
    return list(enumerate(vectors.astype(np.int64).tolist()))


@pytest.mark.parametrize("kind", ["one length", "many lengths", "ties"])
def test_results_match_brute_force(spark, kind):
    rows = generate_vectors(kind)
    queries = rows[::20]
    result_df = top_inner_products(
        make_df(spark, queries, VECTORS_SCHEMA),
        make_df(spark, rows, VECTORS_SCHEMA),
        7,
        4000,
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, rows, 7))


@pytest.mark.parametrize("kind", ["one length", "many lengths"])
def test_pruning_skips_inner_products_without_changing_results(kind, monkeypatch):
    rows = generate_vectors(kind)
    candidate_counts = []
    original_products = top_k._products

    def spy_products(queries, candidates):
        candidate_counts.append(len(candidates.ids))
        return original_products(queries, candidates)

    monkeypatch.setattr(top_k, "_products", spy_products)
    monkeypatch.setattr(top_k, "BUCKET_VECTORS", 128)
    table = pa.Table.from_pylist(
        [{"vec_id": n, "variant": 0, "vector": v} for n, v in rows]
    )
    buckets = list(top_k._bucket_by_norm(table))
    for query_index, block in enumerate(table[:40].to_batches(1)):
        result_ids = top_k._search_block(block, buckets, 5)["vec_id"].to_pylist()
        assert result_ids == [
            row[2] for row in brute_force_top_k([rows[query_index]], rows, 5)
        ]
    assert sum(candidate_counts) < 40 * len(rows) / 5


def test_stripes_and_queries_can_span_multiple_arrow_batches(spark):
    rows = generate_vectors("many lengths")[:600]
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 13)
    try:
        input_dfs = [
            make_df(spark, input_rows, VECTORS_SCHEMA)
            for input_rows in (rows[::10], rows)
        ]
        assert_rows_equal(
            top_inner_products(*input_dfs, 4, 400),
            brute_force_top_k(rows[::10], rows, 4),
        )
    finally:
        spark.conf.unset(conf_key)


def test_candidates_are_shuffled_once_and_duplicates_do_not_skew_stripes(
    spark, monkeypatch
):
    def report_stripe_sizes(k, batches):
        stripe_ids = [
            row["stripe"]
            for batch in batches
            for row in batch.to_pylist()
            if row["vec_id"] == 0
        ]
        for stripe in set(stripe_ids):
            size_row = {
                "query_id": stripe,
                "variant": 0,
                "vec_id": 0,
                "score": stripe_ids.count(stripe),
            }
            yield pa.RecordBatch.from_pylist([size_row])

    monkeypatch.setattr(top_k, "_search_stripes", report_stripe_sizes)
    queries_df = make_df(spark, [(i, [i]) for i in range(1, 300)], VECTORS_SCHEMA)
    result_df = top_inner_products(
        queries_df, make_df(spark, [(0, [1])] * 4000, VECTORS_SCHEMA), 1, 400
    )
    stripe_sizes = [row.score for row in result_df.collect()]
    assert sum(stripe_sizes) == 4000 and max(stripe_sizes) < 300


def test_edge_case_rows(spark):
    large_value = 2**31 + 1
    valid_rows = [
        (1, [large_value, 1]),
        (2, [large_value, -2]),
        (3, [-4]),
        (4, []),
        (5, [0, 0]),
        (6, [-1, -1, 9]),
    ]
    valid_rows += [(3, [-4])]
    df = make_df(
        spark, [*valid_rows, (None, [1, 1]), (7, None), (8, [1, None])], VECTORS_SCHEMA
    )
    df = with_conflicting_columns(df, "row", "stripe", "variant", "score")
    assert_rows_equal(
        top_inner_products(df, df, 10),
        brute_force_top_k(valid_rows[:-1], valid_rows, 10),
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    non_empty_df = make_df(spark, [(1, [1])], VECTORS_SCHEMA)
    assert top_inner_products(empty_df, non_empty_df, 3).isEmpty()
    assert top_inner_products(non_empty_df, empty_df, 3).isEmpty()


def test_quantisation_rounds_down_and_rejects_non_finite_values(spark):
    embeddings = [[0.5, -0.0001], [math.nan], [-math.inf], [1.0, None], None]
    df = make_df(
        spark, list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    )
    results = df.orderBy("vec_id").select(quantise_vector("embedding")).collect()
    assert [row[0] for row in results] == [[512, -1], None, None, None, None]
