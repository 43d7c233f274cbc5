import random
from collections import Counter

import corpus_pipeline
from candlewick.session import written_out
from tests.llm.corpora import make_df, generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_benchmark(spark, output_dir, items):
    make_df(spark, items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    question = generate_text(rng, 30)
    write_benchmark(spark, tmp_path, [(0, question)])
    clean_rows = [
        (doc_id, generate_text(rng, 150, lang), lang, source, 0)
        for doc_id, (lang, source) in enumerate(
            [("aa", "src0")] * 50 + [("bb", "src1")] * 10
        )
    ]
    edge_case_rows = [
        (None, generate_text(rng, 90), None, None, None),
        (60, generate_text(rng, 30_000), "aa", "src0", 0),
    ]
    non_alphabetic_rows = [
        (70, None, "aa", "src0", 0),
        (71, "", None, None, 0),
        (72, "12", "aa", "src0", 3),
    ]
    duplicate_rows = [
        clean_rows[1],
        (80, *clean_rows[2][1:]),
        (81, f"{clean_rows[3][1]} ka", *clean_rows[3][2:]),
    ]
    contaminated_rows = [(90, f"{generate_text(rng, 100)} {question}", "aa", "src0", 0)]
    rows = (
        clean_rows
        + edge_case_rows
        + non_alphabetic_rows
        + duplicate_rows
        + contaminated_rows
    )
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "doc", "row", "epoch", "found", "tokens"
    )

    def count_by_doc_id(records):
        return Counter(row[0] for row in records)

    *filter_stages, (_, mix_stage), (_, write_stage) = corpus_pipeline.PIPELINE_STAGES
    expected_counts = count_by_doc_id(rows)
    expected_dtypes = docs_df.dtypes
    for (_, stage), dropped_rows in zip(
        filter_stages,
        (non_alphabetic_rows, duplicate_rows, contaminated_rows),
        strict=True,
    ):
        docs_df = written_out(stage(spark, docs_df, str(tmp_path)))
        expected_counts -= count_by_doc_id(dropped_rows)
        assert (
            docs_df.dtypes == expected_dtypes
            and count_by_doc_id(docs_df.collect()) == expected_counts
        )

    docs_df = written_out(mix_stage(spark, docs_df, str(tmp_path)))
    sampled_counts = count_by_doc_id(docs_df.collect())
    assert docs_df.dtypes == expected_dtypes and set(sampled_counts) <= set(
        expected_counts
    )
    assert {sampled_counts[doc_id] for doc_id in range(50, 60)} == {2}

    sequences = write_stage(spark, docs_df, str(tmp_path)).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(
        sampled_counts
    )
    assert all(row.intact for row in sequences)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    write_benchmark(spark, tmp_path, [])
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
