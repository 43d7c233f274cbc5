"""Detect short license notices in text with fuzzy matching.

If a phrase is split into k + 1 seeds, at least one is unchanged after any k edits. A single
Aho-Corasick pass finds the seeds of all notices, and fuzzy regular expressions with a bounded edit
distance then verify only a small window around each hit.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column

from candlewick.llm import arrays

CHARACTERS_PER_EDIT = 10


class LicenseNotice(NamedTuple):
    """A `phrase` that indicates license `label`. By default, allows one edit per ten characters."""

    label: str
    phrase: str
    max_edits: int | None = None


# Standard names of the three most common software licenses.
BASE_NOTICES = (
    LicenseNotice("mit", "mit license"),
    LicenseNotice("apache", "apache license"),
    LicenseNotice("gpl", "general public license"),
)
# Adds names, identifiers and boilerplate for other licenses and rights reservations.
DEFAULT_NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("agpl", "affero general public license"),
    LicenseNotice("all-rights-reserved", "all rights reserved"),
    LicenseNotice("apache", "spdx license identifier apache", 1),
    LicenseNotice("bsd", "bsd license", 0),
    LicenseNotice("bsd", "redistribution and use in source and binary forms"),
    LicenseNotice("cc-by", "cc by 3.0"),
    LicenseNotice("cc-by", "cc by 4.0"),
    LicenseNotice("cc-by-nc", "attribution noncommercial"),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "attribution noderivatives"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "attribution sharealike"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc0", "cc0 1.0"),
    LicenseNotice("creative-commons", "creative commons"),
    LicenseNotice("epl", "eclipse public license"),
    LicenseNotice("gfdl", "free documentation license"),
    LicenseNotice("gpl", "spdx license identifier gpl", 0),
    LicenseNotice("lgpl", "lesser general public license"),
    LicenseNotice("mit", "permission is hereby granted free of charge"),
    LicenseNotice("mit", "spdx license identifier mit", 0),
    LicenseNotice("mpl", "mozilla public license"),
    LicenseNotice("public-domain", "released into the public domain"),
)

_MATCH_FIELDS = {
    "label": pa.string(),
    "phrase": pa.string(),
    "edits": pa.int64(),
    "first_word": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_RESULT_ARROW_TYPE = pa.struct(
    {"n_words": pa.int64(), "matches": pa.list_(pa.struct(_MATCH_FIELDS))}
)
_RESULT_SCHEMA = (
    "n_words long, matches array<struct<"
    "label string, phrase string, edits long, first_word long, start long, end long>>"
)
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALISATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else 0x20 for code in range(256)
).lower()


def find_notices(
    text: Column | str, notices: Sequence[LicenseNotice] = DEFAULT_NOTICES
) -> Column:
    """Return a struct of the full text's `n_words` and its notice `matches`, ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters. Texts and phrases are
    normalised to words separated by single spaces, with A-Z lowercased, and matches align with word
    boundaries. Each match has its notice's `label` and `phrase`, the Levenshtein distance (`edits`),
    the `first_word` index, and `start` and `end` character offsets. All positions are zero-based.

    Every exact match is reported. A fuzzy match is dropped if it overlaps a better match of the same
    notice, or an equally good earlier one. Null or empty text has no words or matches.
    """
    notices = [_normalise_notice(notice) for notice in dict.fromkeys(notices)]

    def scan_batch(texts: pa.Array) -> pa.Array:
        automaton = _build_seed_automaton(notices)
        contents = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_scan(automaton, content) for content in contents], _RESULT_ARROW_TYPE
        )

    return arrays.apply_text_udf(scan_batch, text, _RESULT_SCHEMA)


def _tokenize(content: bytes) -> list[bytes]:
    return content.translate(_NORMALISATION_TABLE).split()


def _normalise_notice(notice: LicenseNotice) -> LicenseNotice:
    phrase = b" ".join(_tokenize(notice.phrase.encode())).decode()
    max_edits = (
        len(phrase) // CHARACTERS_PER_EDIT
        if notice.max_edits is None
        else notice.max_edits
    )
    if not 0 <= max_edits < len(phrase):
        raise ValueError(f"{notice.phrase!r} needs more characters than edits")
    return LicenseNotice(notice.label, phrase, max_edits)


def _build_seed_automaton(notices: Sequence[LicenseNotice]) -> ahocorasick.Automaton:
    """Build an automaton that maps each seed to its notices and its end offset in their phrases."""
    seed_index = defaultdict(list)
    for notice in notices:
        num_seeds = notice.max_edits + 1
        for start, end in pairwise(
            len(notice.phrase) * i // num_seeds for i in range(num_seeds + 1)
        ):
            seed_index[notice.phrase[start:end]].append((notice, end))
    automaton = ahocorasick.Automaton()
    for seed, postings in seed_index.items():
        automaton.add_word(seed, postings)
    automaton.make_automaton()
    return automaton


def _scan(automaton: ahocorasick.Automaton, content: bytes) -> tuple[int, list[tuple]]:
    words = _tokenize(content)
    normalised = f" {b' '.join(words).decode()} "
    expected_starts = defaultdict(set)
    for last_index, postings in automaton.iter(normalised) if len(automaton) else ():
        for notice, end in postings:
            expected_starts[notice].add(last_index + 1 - end)
    matches = sorted(
        (start, end, edits, notice)
        for notice, starts in expected_starts.items()
        for edits, start, end in _find_best_spans(normalised, notice, starts)
    )
    return len(words), (
        list(_map_to_original_offsets(matches, normalised, content.decode()))
        if matches
        else []
    )


def _find_best_spans(
    normalised: str, notice: LicenseNotice, expected_starts: set[int]
) -> Iterator[tuple]:
    """Yield `(edits, start, end)` matches, fewest edits first, skipping overlapping fuzzy matches."""
    spans = {
        span
        for start in expected_starts
        for span in _iter_candidate_spans(normalised, notice, start)
    }
    scored_spans = (
        (_bounded_edit_distance(notice, normalised[start:end]), start, end)
        for start, end in spans
    )
    covered = set()
    for edits, start, end in sorted(
        span for span in scored_spans if span[0] is not None
    ):
        if not edits or covered.isdisjoint(range(start, end)):
            covered.update(range(start, end))
            yield edits, start, end


def _iter_candidate_spans(
    normalised: str, notice: LicenseNotice, expected_start: int
) -> Iterator[tuple[int, int]]:
    """Yield word-aligned spans whose start and length are within `max_edits` of the expected ones."""
    tolerance = notice.max_edits
    for start in range(
        max(expected_start - tolerance, 1),
        min(expected_start + tolerance + 1, len(normalised)),
    ):
        if normalised[start - 1] == " ":
            expected_end = start + len(notice.phrase)
            ends = range(
                expected_end - tolerance,
                min(expected_end + tolerance + 1, len(normalised)),
            )
            yield from ((start, end) for end in ends if normalised[end] == " ")


def _bounded_edit_distance(notice: LicenseNotice, span: str) -> int | None:
    """Return the edit distance between the span and the phrase, or None if it exceeds `max_edits`."""
    for distance in range(notice.max_edits + 1):
        if regex.fullmatch(f"(?:{regex.escape(notice.phrase)}){{e<={distance}}}", span):
            return distance
    return None


def _map_to_original_offsets(
    matches: list[tuple], normalised: str, text: str
) -> Iterator[tuple]:
    """Convert the offsets of sorted matches in `normalised` to word indices and offsets in `text`."""
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    first_word, cursor = 0, 1
    for start, end, edits, notice in matches:
        first_word = first_word + normalised.count(" ", cursor, start)
        cursor = start
        last_word = first_word + normalised.count(" ", start, end)
        yield notice.label, notice.phrase, edits, first_word, word_spans[first_word][
            0
        ], word_spans[last_word][1]
