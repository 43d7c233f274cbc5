import random
from itertools import pairwise, product

import numpy as np
import pytest

from candlewick.llm import crf
from candlewick.llm.language import fit_language_model, filter_by_language_score
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    SYLLABLES,
    make_df,
    generate_text,
    with_conflicting_columns,
)

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = ["aa"] * 600 + ["bb"] * 60 + ["cc"] * 5 + ["dd"] * 60
    rows = [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        (None, "no id", "xx"),
        (900, None, "yy"),
        (901, "123", "zz"),
        (902, "no label", None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows * 2, LABELLED_DOCUMENTS_SCHEMA), "place", "passage"
    )
    return fit_language_model(docs_df, max_documents=200)


def identify(spark, model, texts):
    docs_df = make_df(spark, list(enumerate(texts)))
    return [
        row[1]
        for row in sorted(docs_df.select("doc_id", model.identify("text")).collect())
    ]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 0, 1, 5, 5, 15, 18])
    emissions = rng.random((18, 2))
    transitions = rng.random((2, 2))
    marginals = np.zeros((18, 2))
    transition_counts = np.zeros((2, 2))
    for start, end in pairwise(offsets):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(2), repeat=len(positions))), int)
        weights = emissions[positions, paths].prod(1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert crf.compute_marginals(emissions, transitions, offsets) == pytest.approx(
        marginals
    )
    assert crf.compute_expectations(emissions, transitions, offsets)[
        1
    ] == pytest.approx(transition_counts)


def test_identifies_frequent_and_rare_languages_in_unseen_texts(spark, model):
    assert model.languages == tuple(SYLLABLES)
    assert (model.transitions.argmax(axis=1) == np.arange(4)).all()
    rng = random.Random(2)
    langs = list(SYLLABLES) * 50
    predictions = identify(
        spark, model, [generate_text(rng, 8, lang).title() for lang in langs]
    )
    assert [prediction.lang for prediction in predictions] == langs


def test_detects_language_switches_and_disambiguates_shared_words_by_context(
    spark, model
):
    segments = {
        "aa": "Shomi taru ka ne lo kimi",
        "cc": "Дако стов",
        "dd": "tzung ka ne lo schei",
    }
    text = "😀 " + ", 42: ".join(segments.values())
    (prediction,) = identify(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == list(segments.items())
    assert prediction.lang == "aa" and prediction.score == pytest.approx(
        19 / 43, abs=0.03
    )


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 60_000, 'bb')}"
    *undetermined, unseen_script, first, second = identify(
        spark, model, [None, "", "12 ½ !?", "漢字", long_text, long_text]
    )
    assert [tuple(prediction) for prediction in undetermined] == [("und", 0.0, [])] * 3
    assert unseen_script.lang in SYLLABLES
    assert first == second and [span.lang for span in first.spans] == ["aa", "bb"]
    assert first.lang == "bb" and 0.7 < first.score < 0.85
    assert identify(spark, model, []) == []


def test_filter_drops_rows_without_dominant_language_and_fills_null_lang(spark, model):
    rng = random.Random(4)
    monolingual_text = generate_text(rng, 30, "bb")
    multilingual_text = " ".join(generate_text(rng, 200, lang) for lang in SYLLABLES)
    rows = [(1, monolingual_text, None), (None, monolingual_text, "fr")]
    rows += [(2, multilingual_text, "aa"), (3, None, "aa"), (4, "1", "aa")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, LABELLED_DOCUMENTS_SCHEMA), "found", "row"
    )
    expected = [
        (1, monolingual_text, "bb", "mine", "mine"),
        (None, monolingual_text, "fr", "mine", "mine"),
    ]
    assert_rows_equal(filter_by_language_score(docs_df, model), expected)


def test_handles_single_language_and_empty_training_sets(spark):
    monolingual_model = fit_language_model(
        make_df(spark, [(1, "only this", "aa")], LABELLED_DOCUMENTS_SCHEMA)
    )
    assert identify(spark, monolingual_model, ["anything"])[0][:2] == ("aa", 1.0)
    untrained_model = fit_language_model(make_df(spark, [], LABELLED_DOCUMENTS_SCHEMA))
    assert identify(spark, untrained_model, ["anything"])[0].lang == "und"
    docs_df = make_df(
        spark, [(1, "words", None), (2, "1 2", None)], LABELLED_DOCUMENTS_SCHEMA
    )
    assert_rows_equal(
        filter_by_language_score(docs_df, untrained_model), [(1, "words", None)]
    )
