"""Test the queries on the sample tables against reference SQL or held-out labels."""

import zlib

import pytest
from pyspark.sql.functions import avg, expr

from candlewick.llm import queries
from candlewick.plain_sql import plain_sql
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.contamination_report,
        queries.archived_pages,
        queries.near_duplicate_classes,
        queries.nearest_vectors,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, plain_sql(query.__name__))


def test_shards_match_reference_sql_and_text_checksums(spark, data_dir):
    shards_df = queries.balanced_shards(spark, data_dir)
    assignments_df = shards_df.select("doc_id", "size", "shard", "slot")
    assert_matches_sql(assignments_df, data_dir, plain_sql("balanced_shards"))
    documents = queries.read_table(spark, data_dir, "documents").collect()
    expected = {row.doc_id: zlib.crc32(row.text.encode()) for row in documents}
    assert dict(shards_df.select("doc_id", "text_crc32").collect()) == expected


def test_exact_license_notices_match_reference_sql(spark, data_dir):
    notices_df = queries.license_notices(spark, data_dir)
    exact_df = notices_df.drop("labels", "score")
    assert_matches_sql(exact_df, data_dir, plain_sql("exact_license_notices"))
    assert not notices_df.filter("labels = 'cc-by-nc' AND score = 1").isEmpty()


@pytest.mark.parametrize(
    "query, table, agrees",
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.document_languages, "documents", "lang_pred = lang"),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, table, agrees):
    labels_df = queries.read_table(spark, data_dir, table)
    predictions_df = query(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    assert predictions_df.agg(avg(expr(agrees).cast("int"))).first()[0] >= 0.97


def test_source_mixture_matches_target_domain_weights(spark, data_dir):
    sampled_df = queries.source_mixture(spark, data_dir)
    token_counts = dict(sampled_df.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.02)


def test_training_sequences_cover_all_documents_and_round_trip(spark, small_data_dir):
    rows = queries.training_sequences(spark, small_data_dir).collect()
    assert sorted(row.slot for row in rows) == list(range(len(rows)))
    assert all(row.intact for row in rows)
    doc_ids = {doc_id for row in rows for doc_id in row.doc_ids}
    assert (
        len(doc_ids) == queries.read_table(spark, small_data_dir, "documents").count()
    )
