"""Word-level language identification with a linear-chain CRF, supporting code-switched text.

A word is a lowercased run of letters. Its features are its character n-grams, its prefixes and
suffixes, and the languages whose lexicons contain it. Learned transition weights encourage adjacent
words to share a label. Each document has only one label, so the model is trained on synthetic
sequences made by splicing together runs of words from different documents.
"""

import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from candlewick.llm import arrays, crf
from candlewick.llm.corpus import pack_row, unpack_row
from candlewick.operators.lookups import broadcast_if_small

UNDETERMINED_LANGUAGE = "und"
MAX_DOCUMENTS = 4000
DOCUMENTS_PER_LANGUAGE = 400
PASSAGE_CHARACTERS = 600
# Below 0.5 so that a text split evenly between two languages is still accepted.
MIN_LANGUAGE_SCORE = 0.4

_NUM_FEATURES = 2**17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_MIN_LEXICON_COUNT = 3
_MEAN_RUN_WORDS = 20
_RUNS_PER_CHAIN = 3
_TRAINING_STEPS = 30
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 1.0
_REG_PARAM = 1.0
# Limit on text bytes per slice times the number of languages, since memory use grows with both.
_SLICE_BUDGET = 6 * 2**20

_SPAN_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "lang": pa.string()}
)
_RESULT_ARROW_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_ARROW_TYPE)}
)
_RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<start long, end long, lang string>>"
)


class _Tokens(NamedTuple):
    """A tokenized batch of texts. `kind` is each word's index into the vocabulary, `spellings`."""

    words: arrays.WordSpans
    text_offsets: np.ndarray
    kind: np.ndarray
    spellings: pa.Array


class _Features(NamedTuple):
    """Hashed feature indices for a vocabulary, with one array per letter or word feature template."""

    per_letter: list[np.ndarray]
    per_word: list[np.ndarray]
    offsets: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        letter_scores = sum(
            weights.take(indices, axis=0) for indices in self.per_letter
        )
        word_scores = sum(weights.take(indices, axis=0) for indices in self.per_word)
        return word_scores + np.add.reduceat(letter_scores, self.offsets[:-1])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per vocabulary word, over the occurrences of each feature."""
        letter_values = np.repeat(values, np.diff(self.offsets))
        return sum(
            np.bincount(indices, values, _NUM_FEATURES) for indices in self.per_word
        ) + sum(
            np.bincount(indices, letter_values, _NUM_FEATURES)
            for indices in self.per_letter
        )


class _Lexicon(NamedTuple):
    """Frequent words (`spellings`), each with a hash of the languages it is frequent in (`entries`)."""

    spellings: pa.Array
    entries: np.ndarray

    def features(self, vocabulary: pa.Array) -> _Features:
        data, byte_offsets = arrays.flatten_bytes(vocabulary)
        letters = data.view(np.uint32).astype(np.uint64)
        offsets = byte_offsets // 4
        starts, ends = offsets[:-1], offsets[1:]
        remaining = np.repeat(ends, np.diff(offsets)) - np.arange(len(letters))
        lexicon_indices = (
            pc.index_in(vocabulary, self.spellings)
            .fill_null(len(self.entries))
            .to_numpy()
        )
        per_letter = []
        per_word = [np.append(self.entries, np.uint64(0))[lexicon_indices]]
        ngram_hashes = np.ones_like(letters)
        for length in range(1, _MAX_AFFIX_LENGTH + 1):
            ngram_hashes = arrays.combine_hashes(
                ngram_hashes, np.roll(letters, 1 - length) * (remaining >= length)
            )
            if length <= _MAX_NGRAM_LENGTH:
                per_letter.append(ngram_hashes)
            per_word.append(arrays.combine_hashes(ngram_hashes[starts], 1))
            per_word.append(
                arrays.combine_hashes(
                    ngram_hashes[np.maximum(ends - length, starts)], 2
                )
            )

        def to_feature_indices(hash_arrays: list[np.ndarray]) -> list[np.ndarray]:
            return [
                hashes.view(np.int64) & (_NUM_FEATURES - 1) for hashes in hash_arrays
            ]

        return _Features(
            to_feature_indices(per_letter), to_feature_indices(per_word), offsets
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    is_letter: np.ndarray
    lexicon: _Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's predicted `lang`, its `score` and its `spans`.

        The score is the expected fraction of letters in a language. The highest-scoring language is
        chosen, with ties broken by name. Spans are runs of words with the same most likely language,
        with `start` and `end` as character offsets. Null text and text without letters get
        `UNDETERMINED_LANGUAGE` with score 0, as does all text if the model has no languages.
        """
        slice_bytes = _SLICE_BUDGET // max(len(self.languages), 4)
        return arrays.apply_text_udf(self._identify, text, _RESULT_SCHEMA, slice_bytes)

    def _identify(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts, self.is_letter)
        words = tokens.words
        if not self.languages or not len(words.starts):
            return pa.array(
                [(UNDETERMINED_LANGUAGE, 0.0, [])] * len(texts), _RESULT_ARROW_TYPE
            )
        scores = self.lexicon.features(tokens.spellings).scores(self.weights)
        emissions = crf.compute_potentials(scores, axis=1).take(tokens.kind, axis=0)
        marginals = crf.compute_marginals(
            emissions, crf.compute_potentials(self.transitions), words.offsets
        )
        label_names = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        spans = _build_language_spans(tokens, marginals.argmax(axis=1), label_names)

        marginals *= (words.ends - words.starts)[:, None]
        has_words = np.diff(words.offsets) > 0
        letter_counts = np.add.reduceat(marginals, words.offsets[:-1][has_words])
        best_label = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        best_label[has_words] = letter_counts.argmax(axis=1)
        # Round because the last digits depend on which sequences were batched in a matrix product.
        score[has_words] = np.round(
            letter_counts.max(axis=1) / letter_counts.sum(axis=1), 9
        )
        return pa.StructArray.from_arrays(
            [label_names.take(best_label), pa.array(score), spans],
            type=_RESULT_ARROW_TYPE,
        )


def fit_language_model(
    docs: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    docs_per_language: int = DOCUMENTS_PER_LANGUAGE,
    passage_characters: int = PASSAGE_CHARACTERS,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns of a bounded, stratified sample of `docs`.

    A hash of `doc_id` selects about `docs_per_language` documents per language (all of them for
    rarer languages), up to `max_documents` in total. Each contributes one passage of at most
    `passage_characters`. Rows with a null id, language or text, or without letters, are not used for
    training. Duplicate rows count once, and other columns are ignored. The model takes about 0.5 MB
    per language.
    """
    labelled = docs.select("doc_id", "lang").dropna()
    id_hash = xxhash64("doc_id")
    # `place` is a document's expected rank within its language when ordered by the hash.
    sampled_ids = (
        labelled.join(broadcast_if_small(labelled.groupBy("lang").count()), "lang")
        .withColumn("place", (id_hash / 2.0**64 + 0.5) * col("count"))
        .filter(col("place") <= docs_per_language)
        .distinct()
        .orderBy("place", "lang")
        .limit(max_documents)
    )
    start = 1 + pmod(
        id_hash, greatest(F.length("text") - passage_characters + 1, lit(1))
    )
    passage = substring(make_valid_utf8("text"), start.cast("int"), passage_characters)
    sample = (
        docs.select("doc_id", "lang", "text")
        .join(broadcast(sampled_ids), ["doc_id", "lang"])
        .select("place", "lang", coalesce(passage, lit("")).alias("passage"))
        .distinct()
        .orderBy("place", "lang", "passage")
        .limit(max_documents)
        .collect()
    )
    sample = [row for row in sample if any(map(str.isalpha, row.passage))]
    return _train_crf([row.passage for row in sample], [row.lang for row in sample])


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_LANGUAGE_SCORE
) -> DataFrame:
    """Keep rows whose `text` has a detected language with a score of at least `min_score`.

    A null `lang` is filled with the detected language, and all other values are unchanged. A model
    with no languages cannot score text, so it drops only the texts without letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = pack_row(docs, model.identify("text").alias("found"))
    accepted = scored.filter(
        (col("found.score") > 0) & (col("found.score") >= min_score)
    )
    filled_row = col("row").withField("lang", coalesce("row.lang", "found.lang"))
    return unpack_row(accepted.select(filled_row.alias("row")))


def _tokenize(texts: pa.Array, is_letter: np.ndarray) -> _Tokens:
    lowercased = pc.utf8_lower(texts)
    concatenated = arrays.flatten_bytes(lowercased)[0].tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    text_offsets = arrays.lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
    in_word = is_letter.take(code_points)
    words = arrays.find_word_spans(in_word, text_offsets)
    word_bytes = arrays.to_binary_array(
        code_points[in_word], arrays.lengths_to_offsets(words.ends - words.starts)
    )
    encoded = word_bytes.dictionary_encode()
    return _Tokens(words, text_offsets, encoded.indices.to_numpy(), encoded.dictionary)


def _build_language_spans(
    tokens: _Tokens, labels: np.ndarray, label_names: pa.Array
) -> pa.Array:
    words = tokens.words
    is_boundary = np.diff(labels, prepend=-1, append=-1) != 0
    is_boundary[words.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    offsets = np.searchsorted(boundaries, words.offsets)
    text_starts = tokens.text_offsets[arrays.offsets_to_segment_ids(offsets)]
    first, last = boundaries[:-1], boundaries[1:] - 1
    fields = [
        words.starts[first] - text_starts,
        words.ends[last] - text_starts,
        label_names.take(labels[first]),
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, type=_SPAN_ARROW_TYPE)
    )


def _train_crf(passages: list[str], langs: list[str]) -> LanguageModel:
    """Maximise the L2-regularised conditional log-likelihood of the word labels with AdaGrad."""
    is_letter = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    language_ids = {name: index for index, name in enumerate(sorted(set(langs)))}
    num_languages = len(language_ids)
    weights = np.zeros((_NUM_FEATURES, num_languages), np.float32)
    transitions = np.zeros((num_languages, num_languages))
    tokens = _tokenize(pa.array(passages, pa.string()), is_letter)
    labels = np.array([language_ids[lang] for lang in langs], np.int64)
    labels = labels[arrays.offsets_to_segment_ids(tokens.words.offsets)]
    word_counts = np.zeros((len(tokens.spellings), num_languages))
    np.add.at(word_counts, (tokens.kind, labels), 1)
    lexicon = _build_lexicon(tokens.spellings, word_counts)
    model = LanguageModel(tuple(language_ids), is_letter, lexicon, weights, transitions)
    if num_languages < 2:
        return model

    features = lexicon.features(tokens.spellings)
    order, offsets = _splice_passages(tokens.words.offsets)
    word_ids = tokens.kind[order]
    labels = labels[order]
    bigram_starts = np.flatnonzero(np.diff(arrays.offsets_to_segment_ids(offsets)) == 0)
    observed_transitions = np.zeros((num_languages, num_languages))
    np.add.at(
        observed_transitions, (labels[bigram_starts], labels[bigram_starts + 1]), 1
    )
    accumulators = [np.ones_like(weights), np.ones_like(transitions)]
    for _ in range(_TRAINING_STEPS):
        emissions = crf.compute_potentials(features.scores(weights), axis=1).take(
            word_ids, axis=0
        )
        marginals, expected_transitions = crf.compute_expectations(
            emissions, crf.compute_potentials(transitions), offsets
        )
        residuals = word_counts.T - [
            np.bincount(word_ids, marginal, len(word_counts))
            for marginal in marginals.T
        ]
        gradients = [
            np.array([features.totals(residual) for residual in residuals]).T,
            observed_transitions - expected_transitions,
        ]
        for params, gradient, accumulator, learning_rate in zip(
            (weights, transitions),
            gradients,
            accumulators,
            (_LEARNING_RATE, _TRANSITION_LEARNING_RATE),
        ):
            gradient = gradient - _REG_PARAM * params
            accumulator += gradient**2
            params += learning_rate * gradient / np.sqrt(accumulator)
    return model


def _build_lexicon(vocabulary: pa.Array, word_counts: np.ndarray) -> _Lexicon:
    is_frequent = word_counts >= _MIN_LEXICON_COUNT
    frequent_ids = np.flatnonzero(is_frequent.any(axis=1))
    language_hashes = arrays.splitmix64(
        np.arange(1, word_counts.shape[1] + 1, dtype=np.uint64)
    )
    return _Lexicon(
        vocabulary.take(frequent_ids),
        is_frequent[frequent_ids].astype(np.uint64) @ language_hashes,
    )


def _splice_passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split passages into runs of words and shuffle them. Return the word order and sequence offsets."""
    rng = np.random.default_rng(0)
    is_boundary = rng.random(offsets[-1] + 1) < 1 / _MEAN_RUN_WORDS
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_order = rng.permutation(len(boundaries) - 1)
    run_lengths = np.diff(boundaries)[run_order]
    run_offsets = arrays.lengths_to_offsets(run_lengths)
    return arrays.ranges(boundaries[run_order], run_lengths), np.append(
        run_offsets[:-1:_RUNS_PER_CHAIN], run_offsets[-1]
    )
