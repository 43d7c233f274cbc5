"""Queries that run the corpus operators with production settings on full tables in a data folder."""

from datetime import UTC, datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from candlewick.llm.decontamination import detect_contamination
from candlewick.llm.jaccard_join import cluster_near_duplicates
from candlewick.llm.language import fit_language_model
from candlewick.llm.licenses import BASE_NOTICES, find_notices
from candlewick.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    sample_mixture,
    word_count,
)
from candlewick.llm.page_archive import read_pages, write_pages
from candlewick.llm.quality import fit_quality_model
from candlewick.llm.sharding import assign_shards, write_shards
from candlewick.llm.shingles import SimilarityConfig
from candlewick.llm.token_shards import read_index, read_sequences, write_token_shards
from candlewick.llm.tokenizer import Tokenizer
from candlewick.llm.top_k import quantise_vector, top_inner_products
from candlewick.operators.lookups import prevent_broadcast
from candlewick.session import configure_session, new_scratch_folder, written_out

NUM_SHARDS = 40

# Sources for each curated domain. All other sources map to the web domain.
CURATED_SOURCES = {
    "books": ("src1", "src2"),
    "science": ("src3", "src4", "src5", "src6"),
    "forums": ("src7", "src8", "src9", "src10", "src11"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "science": 0.25, "books": 0.15, "forums": 0.15}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def build_training_recipe() -> MixtureRecipe:
    """Build the training data mixture recipe.

    Domains are weighted by `DOMAIN_WEIGHTS`, English gets three times the weight of any other
    language, and the source distribution is smoothed with an exponent of 0.5.
    """
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    ]
    levels = (
        MixtureLevel(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", {"en": 3.0}),
        MixtureLevel("source", exponent=0.5),
    )
    return MixtureRecipe(levels, max_epochs=2)


def write_and_verify_sequences(docs: DataFrame, folder: str) -> DataFrame:
    """Write `docs` as token shards and return the index, with `intact` set where checksums match."""
    spark = docs.sparkSession
    write_token_shards(docs, folder, Tokenizer.load())
    stored_checksums = read_sequences(spark, folder).select(
        "slot", crc32("tokens").alias("stored")
    )
    index = read_index(spark, folder).withColumn(
        "file", concat(lit(f"{folder}/"), "file")
    )
    checksum_matches = col("stored").eqNullSafe(col("tokens_crc32"))
    joined = index.join(prevent_broadcast(stored_checksums), "slot", "left")
    return joined.withColumn("intact", checksum_matches).drop("stored")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 13-grams, and the items they match."""
    contamination = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to 40 size-balanced shards with contiguous ID ranges and read them back."""
    sharded_docs = assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    return write_shards(sharded_docs, new_scratch_folder(spark)).select(
        "doc_id",
        "size",
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication and read back their metadata."""
    folder = new_scratch_folder(spark)
    write_pages(read_table(spark, data_dir, "pages"), folder, datetime.now(UTC))
    return read_pages(spark, folder, with_html=False).drop("url", "html")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(4, Fraction(85, 100))).select(
        "doc.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "class_size",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(3, 1)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_docs = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise_vector("embedding").alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, 10)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus and return each sequence's training slot, file location and documents."""
    return write_and_verify_sequences(
        read_table(spark, data_dir, "documents"), new_scratch_folder(spark)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document. `score` is the similarity of the best match."""
    docs = read_table(spark, data_dir, "documents")
    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    exact_base_matches = F.filter(
        "found.matches", lambda m: (m["edits"] == 0) & m["phrase"].isin(base_phrases)
    )
    similarities = transform(
        "found.matches", lambda m: 1 - m["edits"] / length(m["phrase"])
    )
    scanned_docs = docs.select(
        "doc_id", find_notices("text").alias("found")
    ).withColumn("base", exact_base_matches)
    return scanned_docs.select(
        "doc_id",
        "found.n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(col("found.matches.label")).alias("labels"),
        zeroifnull(array_max(similarities)).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, holding out a quarter from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(4, 2)
    prediction = fit_language_model(docs.filter(~is_held_out)).identify("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").alias("n_spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents with `build_training_recipe`, returning a row per document and epoch drawn."""
    recipe = build_training_recipe()
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        recipe.levels[0].name().alias("domain"),
        "lang",
        "source",
        word_count("text").alias("n_tokens"),
        xxhash64("doc_id", "text").alias("identity"),
    )
    sampled_docs = sample_mixture(
        written_out(doc_stats), recipe, col("n_tokens"), col("identity")
    )
    return sampled_docs.drop("identity")


def _in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null IDs belong to no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold_index)


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
