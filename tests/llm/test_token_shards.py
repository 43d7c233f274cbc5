import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm.feistel import FeistelPermutation
from candlewick.llm.token_shards import (
    read_index,
    read_layout,
    read_sequences,
    write_token_shards,
)
from candlewick.llm.tokenizer import Tokenizer
from tests.llm.corpora import make_df, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def encoding(tokenizer):
    return tokenizer.encoding()


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers())
def test_permutation_is_bijective_and_invertible(size, key):
    permutation = FeistelPermutation(size, key)
    slots = permutation.slots(np.arange(size))
    assert sorted(slots) == permutation.numbers(slots).tolist() == list(range(size))


def test_permutation_is_uncorrelated_and_depends_on_key():
    indices = np.arange(20_000)
    permuted = [FeistelPermutation(10**12 + 1, key).slots(indices) for key in (1, 2)]
    assert (
        np.abs(
            np.corrcoef([indices, *permuted, np.roll(permuted[0], 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("as't1.é漢 \n\t\x1c\x85\xa0 ") | st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoding, texts):
    token_ids, offsets = tokenizer._encode_texts(encoding, pa.array(texts))
    expected = [
        [*encoding.encode_ordinary(text), tokenizer.end_of_text] for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_edge_case_rows_round_trip(spark, tmp_path, tokenizer, encoding):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(300), "bb")) for doc_id in range(100)
    ]
    rows += [
        (None, "no id <|endoftext|>"),
        (100, None),
        (101, ""),
        *[(102, "again")] * 3,
    ]
    rows += [(103, generate_text(rng, 20_000)), (104, "\n" * 1_500_000 + "end")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "tokens", "run", "slot", "count"
    )
    output_dir = tmp_path / "tokens"
    layout = write_token_shards(
        docs_df, str(output_dir), tokenizer, 7, 256, 500, waves=3
    )
    assert read_layout(spark, str(output_dir)) == layout
    shard_bytes = read_shard_bytes(output_dir)
    assert {len(data) for data in shard_bytes[:-1]} == {500 * 512}

    tokens_by_slot = np.frombuffer(b"".join(shard_bytes), layout.dtype).reshape(
        layout.sequences, 256
    )
    stream = tokens_by_slot[
        FeistelPermutation(layout.sequences, 7).slots(np.arange(layout.sequences))
    ].ravel()
    assert set(stream[layout.tokens - 1 :]) == {layout.end_of_text}
    doc_ends = np.flatnonzero(stream[: layout.tokens] == layout.end_of_text) + 1
    texts = [
        encoding.decode(doc_tokens[:-1].tolist())
        for doc_tokens in np.split(stream, doc_ends)[:-1]
    ]
    assert Counter(texts) == Counter(text or "" for _, text in rows)

    index_rows = (
        read_index(spark, str(output_dir))
        .filter("array_contains(doc_ids, 102)")
        .collect()
    )
    assert len(index_rows) > 1
    for row in index_rows:
        start = row.doc_starts[row.doc_ids.index(102)]
        stored_tokens = np.fromfile(
            output_dir / row.file, layout.dtype, 256, offset=row.byte_offset
        )
        assert stored_tokens[start] in (
            *encoding.encode_ordinary("again"),
            layout.end_of_text,
        )

    resumed_rows = sorted(
        read_sequences(spark, str(output_dir), first_slot=777).collect()
    )
    assert [row.slot for row in resumed_rows] == list(range(777, layout.sequences))
    assert (
        b"".join(row.tokens for row in resumed_rows) == tokens_by_slot[777:].tobytes()
    )


def test_output_depends_on_key_but_not_on_partitioning(spark, tmp_path, tokenizer):
    rng = random.Random(2)
    rows = [(i % 40, generate_text(rng, 30)) for i in range(60)]
    runs = {"one": (rows, 1, 0), "other": (rows[::-1], 5, 0), "keyed": (rows, 1, 1)}
    for name, (input_rows, num_partitions, key) in runs.items():
        docs_df = make_df(spark, input_rows, partitions=num_partitions)
        write_token_shards(
            docs_df, str(tmp_path / name), tokenizer, key, 32, 64, waves=num_partitions
        )
    baseline, repartitioned, rekeyed = (
        read_shard_bytes(tmp_path / name) for name in runs
    )
    assert baseline == repartitioned != rekeyed


def test_heavily_duplicated_rows_are_all_written_and_interleaved(
    spark, tmp_path, tokenizer
):
    rows = [(i, f"text {i}") for i in range(1, 3001)] + [(0, "again")] * 3000
    for name, num_partitions in {"one": 1, "other": 5}.items():
        docs_df = make_df(spark, rows, partitions=num_partitions)
        write_token_shards(docs_df, str(tmp_path / name), tokenizer, 0, 512, 8, waves=1)
    assert read_shard_bytes(tmp_path / "one") == read_shard_bytes(tmp_path / "other")

    index_rows = read_index(spark, str(tmp_path / "one")).orderBy("sequence").collect()
    ordered_doc_ids = [doc_id for row in index_rows for doc_id in row.doc_ids]
    assert (
        max(len(list(duplicates)) for _, duplicates in groupby(ordered_doc_ids)) < 200
    )
    token_ids = np.frombuffer(
        b"".join(read_shard_bytes(tmp_path / "one")), tokenizer.dtype
    )
    assert (token_ids == tokenizer.encoding().encode_ordinary("again")[0]).sum() == 3000


def test_empty_input(spark, tmp_path, tokenizer):
    output_dir = str(tmp_path / "tokens")
    assert write_token_shards(make_df(spark, []), output_dir, tokenizer).shards == 0
    assert (
        read_index(spark, output_dir).isEmpty()
        and read_sequences(spark, output_dir).isEmpty()
    )
