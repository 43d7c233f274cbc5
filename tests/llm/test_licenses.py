import random

import pytest

from candlewick.llm.licenses import DEFAULT_NOTICES, LicenseNotice, find_notices
from tests.llm.corpora import make_df, with_conflicting_columns


def scan_licenses(spark, texts, notices=DEFAULT_NOTICES):
    docs_df = with_conflicting_columns(
        make_df(spark, list(enumerate(texts))), "matches", "n_words"
    )
    result_df = docs_df.select("doc_id", find_notices("text", notices))
    return [row[1] for row in sorted(result_df.collect())]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_matches(text, notice):
    """Yield all exact matches, then the closest non-overlapping fuzzy matches by edit distance."""
    words, matched_positions = text.split(), set()
    spans = [
        (start, end)
        for start in range(len(words))
        for end in range(start + 1, min(start + 8, len(words)) + 1)
    ]
    scored_spans = [
        (edit_distance(" ".join(words[start:end]), notice.phrase), start, end)
        for start, end in spans
    ]
    for edits, start, end in sorted(scored_spans):
        if edits == 0 or (
            edits <= notice.max_edits
            and matched_positions.isdisjoint(range(start, end))
        ):
            matched_positions.update(range(start, end))
            yield start, notice.label, edits, " ".join(words[start:end])


def test_fuzzy_matching_agrees_with_brute_force(spark):
    rng = random.Random(1)
    notices = [
        LicenseNotice("mit", "mit license", 1),
        LicenseNotice("gpl", "general public license", 3),
    ]
    texts = []
    for _ in range(200):
        # Deliberately corrupt the notices with random character edits.
        chars = list(" ".join(notice.phrase for notice in rng.choices(notices, k=3)))
        for _ in range(rng.randrange(9)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "e", "x", " "])
        texts.append(" ".join("".join(chars).split()))
    for text, result in zip(texts, scan_licenses(spark, texts, notices), strict=True):
        spans = [
            (m.first_word, m.label, m.edits, text[m.start : m.end])
            for m in result.matches
        ]
        assert sorted(spans) == sorted(
            span for notice in notices for span in brute_force_matches(text, notice)
        )


def test_span_offsets_refer_to_original_text(spark):
    text = "Été 😀: see the  MIT\n--License, not a permit license. "
    text += "GNU Lesser General Public Licence!"
    (result,) = scan_licenses(spark, [text])
    assert result.n_words == 15
    assert [
        (m.label, m.edits, m.first_word, text[m.start : m.end]) for m in result.matches
    ] == [
        ("mit", 0, 4, "MIT\n--License"),
        ("lgpl", 1, 11, "Lesser General Public Licence"),
        ("gpl", 1, 12, "General Public Licence"),
    ]


def test_handles_edge_case_texts(spark):
    long_text = "word " * 500_000 + "apache license " * 3000
    *blank_results, first, second = scan_licenses(
        spark, [None, "", "?!", long_text, long_text]
    )
    assert [tuple(result) for result in blank_results] == [(0, [])] * 3
    assert first == second
    assert [match.first_word for match in first.matches] == list(
        range(500_000, 506_000, 2)
    )
    assert scan_licenses(spark, []) == []


def test_notice_phrase_must_be_longer_than_max_edits(spark):
    with pytest.raises(ValueError):
        find_notices("text", [LicenseNotice("x", "gpl", 3)])
