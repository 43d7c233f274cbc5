import random

import numpy as np
import pytest

from candlewick.llm.quality import fit_quality_model
from tests.llm.corpora import make_df, generate_text, with_conflicting_columns, words

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corpus(seed, num_docs):
    """Generate synthetic texts: low-quality at even indices, clean prose at odd indices."""
    rng = random.Random(seed)
    corruption_fns = [
        lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens),
        lambda tokens: " | ".join(tokens),
        lambda tokens: " ".join(tokens[:6] * 15),
    ]
    return [
        generate_text(rng, 80) if i % 2 else rng.choice(corruption_fns)(words(rng, 80))
        for i in range(num_docs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_df(
        spark, [*enumerate(generate_corpus(1, 300)), (None, "no id"), (300, None)] * 2
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(301)] + [
        (None, 1),
        (1, None),
        (999, 0),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs_df, "label", "terms"),
        make_df(spark, labels * 2, LABELS_SCHEMA),
    )


def scores(spark, model, texts, partitions=3, **options):
    docs_df = make_df(spark, list(enumerate(texts)), partitions=partitions)
    scored_df = docs_df.select("doc_id", model.score("text", **options))
    return [row[1] for row in sorted(scored_df.collect())]


def test_classifies_unseen_texts_regardless_of_partitioning(spark, model):
    texts = generate_corpus(2, 400)
    actual = scores(spark, model, texts)
    assert np.mean([(score >= 0.5) == i % 2 for i, score in enumerate(actual)]) >= 0.98
    assert actual == scores(spark, model, texts, partitions=1)


def test_knn_scores_match_brute_force(spark, model):
    assert len(model.labels) == 301
    expected = []
    for similarities in (
        model.examples.astype(np.int64) @ model.examples.astype(np.int64).T
    ):
        if similarities.any():
            weights = np.where(
                similarities >= max(sorted(similarities)[-200], 1), similarities, 0
            )
            expected.append(weights @ model.labels / weights.sum())
    actual = scores(spark, model, generate_corpus(1, 300), neighbours=200)
    assert sorted(actual) == pytest.approx(sorted(expected))


def test_blank_texts_get_mean_label_and_long_texts_are_not_truncated(spark, model):
    rng = random.Random(3)
    text_with_noisy_suffix = generate_text(rng, 2000) + " | ".join(words(rng, 300_000))
    *blank_scores, long_text_score = scores(
        spark, model, [None, "", " \n", text_with_noisy_suffix]
    )
    assert blank_scores == [pytest.approx(150 / 301)] * 3 and long_text_score < 0.5


def test_includes_tied_neighbours_and_respects_max_examples(spark):
    docs_df = make_df(spark, [(doc_id, "the same text") for doc_id in range(4)])
    labels_df = make_df(spark, [(0, 0), (1, 1), (2, 1), (3, 1)], LABELS_SCHEMA)
    assert scores(
        spark, fit_quality_model(docs_df, labels_df), ["the same text"], neighbours=1
    ) == [0.75]
    assert len(fit_quality_model(docs_df, labels_df, max_examples=2).labels) == 2


def test_handles_empty_input(spark):
    untrained_model = fit_quality_model(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert scores(spark, untrained_model, ["any text", None]) == [0.5, 0.5]
    assert scores(spark, untrained_model, []) == []
