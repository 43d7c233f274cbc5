import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import jaccard_join
from candlewick.llm.jaccard_join import (
    remove_near_duplicates,
    count_similar_documents,
    find_similar_pairs,
    cluster_near_duplicates,
)
from candlewick.llm.shingles import SimilarityConfig, build_shingle_sets
from candlewick.llm.signature_tree import (
    build_token_bitmap,
    generate_candidate_pairs,
    find_connected_components,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_df, generate_text, with_conflicting_columns, words


def make_shingles(text, shingle_size):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def links(shingle_sets, threshold):
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and overlap >= threshold * (
            len(left_set) + len(right_set) - overlap
        ):
            yield left_id, right_id, overlap / (
                len(left_set) + len(right_set) - overlap
            )


def compute_expected_clusters(texts, config):
    shingle_sets = [make_shingles(text, config.words) for text in texts]
    roots = list(range(len(shingle_sets)))
    for left_id, right_id, _ in links(shingle_sets, config.threshold):
        min_root, max_root = sorted((roots[left_id], roots[right_id]))
        if min_root != max_root:
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in enumerate(roots)
    ]


def generate_near_duplicates(seed, group_sizes):
    """Generate groups of texts by successive small edits, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    boilerplate, texts = words(rng, 25), []
    for group_size in group_sizes:
        variants = [words(rng, rng.choice([3, 12, 40, 45, 90, 400]))]
        for _ in range(group_size - 1):
            tokens = list(rng.choice(variants))
            start = rng.randrange(len(tokens) + 1)
            tokens[start : start + rng.randrange(4)] = words(rng, rng.randrange(4))
            variants.append(tokens)
        suffix = rng.choice([[], boilerplate])
        texts += [" ".join(tokens + suffix) for tokens in variants]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.text("aAéÉ\x00\x1c\xa0 \n\x0b", max_size=40), min_size=1),
    st.integers(1, 4),
)
def test_hashing_preserves_shingle_overlap(texts, shingle_size):
    hashed_sets = [
        set(shingles.tolist())
        for shingles in build_shingle_sets(pa.array(["x", *texts])[1:], shingle_size)
    ]
    unhashed_sets = [make_shingles(text, shingle_size) for text in texts]
    overlaps = [
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, unhashed_sets)
    ]
    assert overlaps[0] == overlaps[1]


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(17, 20), Fraction(1)])
def test_signature_tree_prunes_most_pairs_without_false_negatives(threshold):
    shingle_sets = [
        shingles
        for shingles in build_shingle_sets(
            pa.array(generate_near_duplicates(1, [15] * 25)), 2
        )
        if len(shingles)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    candidates = generate_candidate_pairs(
        [build_token_bitmap(shingles, 4) for shingles in shingle_sets], sizes, threshold
    )
    candidates = {tuple(sorted(pair)) for pair in candidates}
    expected_pairs = {
        pair[:2]
        for pair in links(
            [set(shingles.tolist()) for shingles in shingle_sets], threshold
        )
    }
    assert expected_pairs <= candidates and len(candidates) < len(shingle_sets) ** 2 / 8


def test_large_cluster_needs_one_comparison_per_near_duplicate():
    base_text = generate_text(random.Random(2), 200)
    shingle_sets = build_shingle_sets(
        pa.array([f"{base_text} {i}" for i in range(2000)]), 4
    )
    compared_pairs = []
    components = find_connected_components(
        [build_token_bitmap(shingles, 4) for shingles in shingle_sets],
        np.array([len(shingles) for shingles in shingle_sets]),
        Fraction(17, 20),
        lambda *pair: not compared_pairs.append(pair),
    )
    assert [len(component) for component in components] == [2000] and len(
        compared_pairs
    ) == 1999


@pytest.mark.parametrize(
    "similarity, chunk_shingles",
    [(SimilarityConfig(4, 0.85), 10**6), (SimilarityConfig(), 4000)],
)
def test_clusters_match_brute_force_with_and_without_chunking(
    spark, similarity, chunk_shingles
):
    texts = generate_near_duplicates(3, [150, 60, 20, *[5] * 20, *[1] * 40])
    clusters_df = cluster_near_duplicates(
        make_df(spark, list(enumerate(texts))), similarity, chunk_shingles
    )
    expected = compute_expected_clusters(texts, similarity)
    assert_rows_equal(
        clusters_df.select("doc.doc_id", "n_shingles", "first.doc_id"), expected
    )


def test_star_shaped_cluster_resolves_in_one_pass(spark, monkeypatch):
    rng = random.Random(6)
    rows_per_pass = []
    original_links = jaccard_join._SimilarityJoin._links
    base_words = [f"w{i}" for i in range(150)]
    texts = [" ".join(base_words)]
    for i in range(300):
        edit_positions = {rng.randrange(5, 70), rng.randrange(80, 145)}
        texts.append(
            " ".join(
                f"x{i}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            )
        )

    def spy_links(join, chunked_df):
        rows_per_pass.append(chunked_df.count())
        return original_links(join, chunked_df)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_links", spy_links)
    docs_df = make_df(spark, list(enumerate(reversed(texts))))
    clusters_df = cluster_near_duplicates(
        docs_df, SimilarityConfig(4, 0.85), chunk_shingles=10_000
    )
    assert clusters_df.select("first.doc_id", "class_size").distinct().collect() == [
        (0, 301)
    ]
    assert rows_per_pass[1] == 0


def test_pairs_match_brute_force_and_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(20)]
    texts = [
        " ".join(tokens[:length]) for length in (20, 17, 14)
    ] + generate_near_duplicates(4, [40, 10, 5, 1])
    texts = list({frozenset(make_shingles(text, 1)): text for text in texts}.values())
    expected = list(links([make_shingles(text, 1) for text in texts], Fraction(17, 20)))
    assert (0, 1, 0.85) in expected
    docs_df = make_df(spark, [*enumerate(texts), (999, texts[0].upper())])
    assert_rows_equal(
        find_similar_pairs(docs_df, SimilarityConfig(1, 0.85), 4000),
        [*expected, (0, 999, 1.0)],
    )


def test_similar_document_counts_match_brute_force_with_duplicates_and_edge_cases(
    spark,
):
    texts = generate_near_duplicates(7, [30, 8, 2, 1])
    rows = list(enumerate([*texts, *[texts[0]] * 25, None, None, "", " "]))
    rows += [rows[1], (None, texts[2])]
    edges = links([make_shingles(text, 5) for _, text in rows], Fraction(4, 5))
    degrees = Counter(node for edge in edges for node in edge[:2])
    counts_df = count_similar_documents(
        with_conflicting_columns(make_df(spark, rows), "count", "n_links"),
        chunk_shingles=4000,
    )
    expected = [(doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows)]
    assert_rows_equal(counts_df.select("doc.doc_id", "n_links"), expected)


def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark):
    long_text = generate_text(random.Random(5), 100_000)
    expected_rows = [
        (1, long_text),
        (3, None),
        (4, None),
        (5, ""),
        (6, " \n"),
        (7, "a b"),
        (7, "c d"),
    ]
    expected_rows += [
        (None, "no id"),
        (8, "twice"),
        (9, long_text[: len(long_text) // 2]),
    ]
    duplicate_rows = [
        (2, f"{long_text} and more"),
        (None, "A  B"),
        (8, "twice"),
        (10, "TWICE"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, expected_rows + duplicate_rows), "doc", "row", "size", "set_id"
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df, [(*row, *["mine"] * 4) for row in expected_rows])


def test_handles_empty_input(spark):
    assert remove_near_duplicates(make_df(spark, [])).isEmpty()
    assert count_similar_documents(make_df(spark, [])).isEmpty()
