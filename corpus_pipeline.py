"""Five-stage pipeline that turns raw documents into token shards in training order.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the columns of `docs`, including any extra ones. Texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.decontamination import decontaminate
from candlewick.llm.jaccard_join import remove_near_duplicates
from candlewick.llm.language import fit_language_model, filter_by_language_score
from candlewick.llm.mixing import sample_mixture
from candlewick.llm.queries import (
    read_table,
    build_training_recipe,
    write_and_verify_sequences,
)
from candlewick.session import configure_session, new_scratch_folder, written_out


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or have no dominant language; fill null `lang`.

    The model is trained on rows with a non-null `lang`. Duplicate rows get the same result.
    """
    configure_session(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Texts match at a Jaccard similarity of at least 0.8 on five-word shingles. Null ids sort
    last. Null and blank texts never match by similarity, so only their exact duplicates are removed.
    """
    configure_session(spark)
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which benchmark passages make up at least 5% of the words.

    Null and empty texts are kept. Each row is evaluated on its own text, regardless of its id.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows using the `build_training_recipe` weights; upsampled rows may appear twice.

    A null language or source forms its own group, and a null text counts as zero tokens.
    Duplicate rows get the same sampling decision.
    """
    configure_session(spark)
    return sample_mixture(docs, build_training_recipe(), epoch_column=None)


def write_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token shards in the shared directory and return one row per sequence.

    A null or empty text yields only an end-of-text token. Duplicate rows are written far apart.
    """
    return write_and_verify_sequences(
        docs, new_scratch_folder(configure_session(spark))
    )


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_shards", write_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = written_out(stage(spark, docs, sf_dir))
    return docs
