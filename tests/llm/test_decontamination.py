import random
import re

from pyspark.sql.functions import col

from candlewick.llm.decontamination import detect_contamination, decontaminate
from candlewick.llm.positional_index import PositionalIndex, extract_terms
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    make_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items):
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words) if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return len(words), len(hit_positions), sorted(matched_ids - {None}), contaminated


def test_detection_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    passage = [f"w{i}" for i in range(30)]
    item = " ".join(passage)
    items = [
        (10, item),
        (10, item),
        (9, " ".join(passage[10:25])),
        (2, "Été CHAUD"),
        (3, "solo"),
    ]
    items += [(4, "x " * 13), (5, None), (6, "?!"), (None, "nameless item")]
    text_at_threshold = f"{generate_text(rng, 247)} {' '.join(passage[:13])}"
    rows = [
        (1, item.upper().replace(" ", ",\n")),
        (2, " ".join(passage[:12])),
        (3, text_at_threshold),
        (4, f"{text_at_threshold} more"),
        (5, "été chaud, Été chaud; solo_solo"),
        (6, "x " * 40),
        (7, f"{generate_text(rng, 50_000)} {item}"),
        (8, None),
        (9, ""),
        (None, "a nameless item"),
        (11, "solo"),
        (11, "solo"),
        # Two documents with the same doc_id, which would falsely match if their terms were merged.
        (12, "Été other"),
        (12, "other chaud"),
        (13, " ".join([*passage[:6], "changed", *passage[7:19]])),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "term", "position", "doc", "fingerprint"
    )
    result_df = detect_contamination(
        docs_df,
        with_conflicting_columns(
            make_df(spark, items, BENCHMARK_SCHEMA), "words", "terms"
        ),
    )
    assert not uses_python_udf(result_df)
    assert_rows_equal(
        result_df.select("doc.doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [(doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows],
    )
    assert result_df.filter("doc.doc_id = 5").first().spans == [(2, 6)]


def test_drops_contaminated_rows_and_leaves_others_unchanged(spark):
    rows = [(1, "the answer"), (1, "no question"), (None, "the answer!"), (None, None)]
    docs_df = with_conflicting_columns(make_df(spark, rows), "doc", "row", "odd.name")
    clean_df = decontaminate(
        docs_df, make_df(spark, [(0, "The answer")], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df, [(*rows[1], *["mine"] * 3), (*rows[3], *["mine"] * 3)])


def test_handles_empty_input(spark):
    assert detect_contamination(
        make_df(spark, []), make_df(spark, [(0, "a")], BENCHMARK_SCHEMA)
    ).isEmpty()
    result = detect_contamination(
        make_df(spark, [(1, "a b")]), make_df(spark, [], BENCHMARK_SCHEMA)
    ).first()
    assert (result.n_words, result.n_hit, result.contaminated) == (2, 0, False)


def find_minimal_spans(words, query, slop):
    def contains_all_terms(start, end):
        return set(query) <= set(words[start:end])

    return [
        (start, end)
        for start in range(len(words))
        for end in range(start + 1, min(start + len(query) + slop, len(words)) + 1)
        if contains_all_terms(start, end)
        and not contains_all_terms(start + 1, end)
        and not contains_all_terms(start, end - 1)
    ]


def test_persisted_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    rng = random.Random(2)
    doc_terms = [rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=120) for _ in range(6)]
    query_terms = [
        list(query) for query in ("f", "ab", "aab", "fea", "dcba", "eee", "az")
    ]
    docs_df = make_df(
        spark, [(doc_id, " ".join(terms)) for doc_id, terms in enumerate(doc_terms)] * 2
    )
    PositionalIndex.build(docs_df, str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    queries_df = make_df(
        spark, [*enumerate(map(" ".join, query_terms)), (99, None)]
    ).select(col("doc_id").alias("query_id"), extract_terms("text").alias("terms"))
    pairs = [
        (*query, *doc)
        for query in enumerate(query_terms)
        for doc in enumerate(doc_terms)
    ]
    columns = ["query_id", "doc.doc_id", "start", "end"]
    assert_rows_equal(
        index.phrase_matches(queries_df).select(columns),
        [
            (query_id, doc_id, start, start + len(query))
            for query_id, query, doc_id, words in pairs
            for start in range(len(words))
            if words[start : start + len(query)] == query
        ],
    )
    assert_rows_equal(
        index.proximity_matches(queries_df, slop=2).select(columns),
        [
            (query_id, doc_id, *span)
            for query_id, query, doc_id, words in pairs
            for span in find_minimal_spans(words, query, 2)
        ],
    )
