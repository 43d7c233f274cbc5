"""Score text quality with weighted k-nearest neighbours in a latent semantic analysis (LSA) space.

Each text is a bag of hashed terms: words, word shapes, and repeat distances of word bigrams. The
space is fitted by truncated singular value decomposition on a bounded sample of labelled texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from candlewick.llm import arrays

MAX_EXAMPLES = 10_000
LATENT_DIMENSIONS = 64
NUM_NEIGHBOURS = 15

# Hash bucket counts for words, word shapes, word-ending bigrams and repeat distances.
_HASH_BUCKET_COUNTS = (1024, 768, 224, 32)
_NUM_TERMS = sum(_HASH_BUCKET_COUNTS)
# Unit vectors are scaled by this factor and rounded. Their dot products are then exact in float32,
# so a text's score does not depend on the other texts in its block.
_QUANTISATION_SCALE = 2048
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model with an LSA `projection`, the projected training `examples` and their labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def score(self, text: Column | str, neighbours: int = NUM_NEIGHBOURS) -> Column:
        """Return the cosine-weighted mean label of the nearest examples, from 0 to 1.

        Each full text is compared with every example, in blocks. Ties with the k-th neighbour are
        included. A text with no similar examples, such as a null or blank one, gets the mean of
        all labels, or 0.5 if there are no labels. Identical texts get identical scores.
        """
        if neighbours < 1:
            raise ValueError("at least one neighbour has to vote")
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.projection, self.examples, self.labels)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            model = QualityModel(*broadcast_model.value)
            block_scores = [model._vote(block, neighbours) for block in _blocks(texts)]
            return pa.array(np.concatenate(block_scores))

        return arrays.apply_text_udf(score_batch, text, "double")

    def _vote(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = (
            _project_to_latent_space(_compute_term_weights(texts), self.projection)
            @ self.examples.T
        )
        kth_index = max(len(self.labels) - neighbours, 0)
        thresholds = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, kth_index, None], 1
        )
        text_ids, example_ids = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(self.labels)
        )
        weights = similarities[text_ids, example_ids].astype(np.float64)
        weight_sums = np.bincount(text_ids, weights, len(texts))
        weighted_votes = np.bincount(
            text_ids, weights * self.labels[example_ids], len(texts)
        )
        return np.divide(
            weighted_votes,
            weight_sums,
            np.full(len(texts), self.labels.mean()),
            where=weight_sums > 0,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = LATENT_DIMENSIONS,
) -> QualityModel:
    """Fit a quality model on the `text` of `docs` and binary `labels`, joined on `doc_id`.

    At most `max_examples` labelled documents are sampled by ID hash, which bounds the size of the
    broadcast model. Null IDs and labels are dropped, multiple labels per ID are averaged, and rows
    are deduplicated. With no examples, every score is 0.5. Other columns are ignored.
    """
    valid_labels = labels.select(
        "doc_id", col(label_column).cast("double").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )

    def encode_term_weights(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for block in _blocks(texts)
                for row in _compute_term_weights(block)
            ]
        )

    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            arrays.apply_text_udf(encode_term_weights, "text", "binary").alias("terms"),
        )
        .distinct()
        .orderBy(xxhash64("doc_id", "terms"))
        .limit(max_examples)
        .toArrow()
        .combine_chunks()
    )
    flat_weights = np.frombuffer(b"".join(sample["terms"].to_pylist()), np.uint8)
    weights = flat_weights.reshape(-1, _NUM_TERMS)
    projection = _fit_lsa_projection(weights, dimensions)
    weight_blocks = np.array_split(weights, len(weights) // _BLOCK_ROWS + 1)
    examples = np.concatenate(
        [_project_to_latent_space(block, projection) for block in weight_blocks]
    )
    return QualityModel(
        projection, examples, np.array(sample["label"].to_pylist(), np.float64)
    )


def _blocks(texts: pa.Array) -> list[pa.Array]:
    return [
        texts[start : start + _BLOCK_ROWS]
        for start in range(0, len(texts), _BLOCK_ROWS)
    ]


def _build_byte_classes() -> np.ndarray:
    """Build a lookup table from byte value to character class.

    Lowercase letters, uppercase letters and digits each form one class, and non-ASCII bytes count
    as lowercase. Every other ASCII character is its own class.
    """
    classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09"):
        classes[first : last + 1] = first
    classes[128:] = ord("a")
    return classes


_BYTE_CLASSES = _build_byte_classes()


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix of square-root relative term frequencies, scaled to 0-255."""
    data, offsets = arrays.flatten_bytes(texts)
    words = arrays.find_word_spans(~arrays.is_ascii_whitespace(data), offsets)
    text_ids = arrays.offsets_to_segment_ids(words.offsets)
    is_first_word = np.diff(text_ids, prepend=-1) > 0

    def hash_bigrams(values: np.ndarray) -> np.ndarray:
        return arrays.combine_hashes(
            np.where(is_first_word, 0, np.roll(values, 1)), values
        )

    word_hashes = arrays.hash_words(arrays.ascii_lower(data), words)
    word_endings = _BYTE_CLASSES[data[words.ends - 1]]
    word_shapes = (
        np.frexp(words.ends - words.starts)[1].astype(np.uint64) * 256 + word_endings
    )
    for positions in (words.starts, (words.starts + words.ends) // 2):
        word_shapes = word_shapes * 256 + _BYTE_CLASSES[data[positions]]
    distance_buckets = np.frexp(
        _compute_repeat_distances(hash_bigrams(word_hashes), text_ids)
    )[1]
    feature_groups = (
        word_hashes,
        arrays.splitmix64(word_shapes),
        hash_bigrams(word_endings),
        distance_buckets,
    )

    group_counts = [
        np.bincount(
            text_ids * num_buckets + (terms % num_buckets).astype(np.int64),
            minlength=len(texts) * num_buckets,
        )
        for terms, num_buckets in zip(feature_groups, _HASH_BUCKET_COUNTS, strict=True)
    ]
    term_counts = np.hstack([counts.reshape(len(texts), -1) for counts in group_counts])
    term_frequencies = term_counts / np.maximum(np.diff(words.offsets), 1)[:, None]
    return np.rint(255 * np.sqrt(term_frequencies)).astype(np.uint8)


def _compute_repeat_distances(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the distance to each hash's previous occurrence in the same text, or 0 if none."""
    order = np.argsort(hashes, kind="stable")
    previous, current = order[:-1], order[1:]
    is_repeat = (hashes[previous] == hashes[current]) & (
        text_ids[previous] == text_ids[current]
    )
    distances = np.zeros(len(hashes), np.int64)
    distances[current[is_repeat]] = (current - previous)[is_repeat]
    return distances


def _fit_lsa_projection(weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors of the TF-IDF matrix, scaled by the IDF weights.

    Uses randomized subspace iteration with a fixed seed (Halko, Martinsson and Tropp, 2011).
    """
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    tfidf = weights * idf.astype(np.float32)
    tfidf /= np.maximum(np.sqrt(np.einsum("ij,ij->i", tfidf, tfidf)), 1)[:, None]
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, dimensions + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(tfidf.T @ (tfidf @ basis)).Q
    reduced = tfidf @ basis
    components = np.linalg.eigh(reduced.T @ reduced).eigenvectors[:, -dimensions:]
    return idf[:, None] * (basis @ components)


def _project_to_latent_space(weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    vectors = weights.astype(np.float64) @ projection
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return np.rint(_QUANTISATION_SCALE * vectors / norms).astype(np.float32)
