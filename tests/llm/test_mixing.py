import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from candlewick.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    allocate_leaf_budgets,
    sample_mixture,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_df, uses_python_udf, with_conflicting_columns

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def compute_budgets(spark, token_counts, recipe):
    leaves = [(path.split("/"), count) for path, count in token_counts.items()]
    budgets_df = allocate_leaf_budgets(
        make_df(spark, leaves, "path array<string>, tokens long"), recipe
    )
    return {"/".join(row.path): row.budget for row in budgets_df.collect()}


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    levels = [
        MixtureLevel("domain", {"web": 3, "spam": 0}),
        MixtureLevel("lang"),
        MixtureLevel("source"),
    ]
    token_counts = {
        "web/en/a": 10,
        "web/en/b": 9000,
        "web/fr/a": 9000,
        "books/en/a": 5,
        "books/en/b": 15,
        "books/fr/a": 9000,
        "code/en/a": 40,
        "spam/en/a": 9000,
    }
    assert compute_budgets(spark, token_counts, MixtureRecipe(levels, 1000)) == {
        "web/en/a": 10,
        "web/en/b": 350,
        "web/fr/a": 360,
        "books/en/a": 5,
        "books/en/b": 15,
        "books/fr/a": 220,
        "code/en/a": 40,
        "spam/en/a": 0,
    }


def test_budgets_sum_exactly_for_large_token_counts(spark):
    token_counts = {
        f"{lang}/{source}": 10**15 // (source + 1)
        for lang in "xyz"
        for source in range(7)
    }
    levels = [
        MixtureLevel("lang", {"x": 0.7}),
        MixtureLevel("source", {("x", "0"): 0, "1": 0.1}, exponent=0.3),
    ]
    budgets = compute_budgets(
        spark, token_counts, MixtureRecipe(levels, 7 * 10**15 + 1, max_epochs=1.5)
    )
    assert sum(budgets.values()) == 7 * 10**15 + 1
    assert all(2 * budgets[path] <= 3 * token_counts[path] for path in token_counts)
    assert budgets["x/0"] == 0 < budgets["y/0"]


def test_samples_each_leaf_in_seeded_order_until_budget_is_met(spark):
    rng = random.Random(1)
    sources = ["hot"] * 900 + ["small"] * 150 + [None] * 10
    rows = [
        (doc_id, "w " * rng.randint(1, 40), None, source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = make_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    recipe = MixtureRecipe(
        [MixtureLevel("lang"), MixtureLevel("source")], 16_000, max_epochs=3, seed=5
    )
    sampled_df = sample_mixture(docs_df, recipe)
    assert not uses_python_udf(sampled_df)

    null_source_budget = 3 * sum(
        len(text.split()) for _, text, _, source in rows if source is None
    )
    per_source_budget = (16_000 - null_source_budget) / 2
    expected = []
    for source, budget in (
        ("hot", per_source_budget),
        ("small", per_source_budget),
        (None, null_source_budget),
    ):
        for epoch in range(3):
            sort_key = xxhash64(
                lit(5), lit(epoch).cast("long"), xxhash64("doc_id", "text")
            )
            for row in (
                docs_df.filter(col("source").eqNullSafe(source))
                .orderBy(sort_key)
                .collect()
            ):
                if budget >= 1:
                    expected.append((row.doc_id, epoch))
                    budget -= len(row.text.split())
    assert_rows_equal(sampled_df.select("doc_id", "epoch"), expected)


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "a", "s"), (2, "", "a", "s"), (None, "w " * 200_000, "a", "s")]
    rows += [(3, "x y", "b", "s"), (3, "x y", "b", "s"), (4, None, "c", "s")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA),
        "path",
        "size",
        "row",
        "turn",
        "epoch",
    )
    sampled_df = sample_mixture(
        docs_df,
        MixtureRecipe([MixtureLevel("lang", {"b": 1e-12})], 400_001, max_epochs=2),
    )
    assert sampled_df.columns == docs_df.columns
    counts = Counter((row.doc_id, row.path) for row in sampled_df.collect())
    assert counts == {(1, "mine"): 2, (2, "mine"): 2, (None, "mine"): 2, (3, "mine"): 2}


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert sample_mixture(
        make_df(spark, [], SOURCED_DOCUMENTS_SCHEMA),
        MixtureRecipe([MixtureLevel("source")]),
    ).isEmpty()
    with pytest.raises(ValueError):
        MixtureLevel("source", {"a": -1})
