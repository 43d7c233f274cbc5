"""Find benchmark passages in training documents using a positional inverted index."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from candlewick.llm.corpus import document_key, exclude_documents
from candlewick.llm.positional_index import PositionalIndex, extract_terms
from candlewick.operators.lookups import broadcast_if_small
from candlewick.session import materialize
from candlewick.sources.folders import work_folder

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = Fraction(1, 20)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Check each row of `docs` (`doc_id`, `text`) for overlap with `benchmark` (`item_id`, `text`).

    An n-gram is `ngram_size` consecutive words of an item, or the whole item if it is shorter. Each
    output row has `doc` (see `document_key`), `n_words`, the merged `spans` of words covered by
    matching n-grams, their word count `n_hit`, the sorted `item_ids` of those n-grams, and
    `contaminated`, which is true if the matched fraction of words is nonzero and at least
    `threshold`. Pass an existing `index` of `docs` to avoid building one.

    Null or empty text has no words in either input, and text is never truncated. Duplicate rows and
    rows with a duplicate or null id each get their own result. Duplicate items count once; an item
    with a null id still matches but is omitted from `item_ids`. An empty benchmark flags no
    documents, empty `docs` produces no rows, and other columns are ignored.
    """
    ngrams = materialize(_build_ngram_queries(benchmark, ngram_size))
    phrases = ngrams.select("query_id", "terms").distinct()
    with work_folder(docs.sparkSession) as work_dir:
        index = index or PositionalIndex.build(docs, f"{work_dir}/index", phrases)
        matches = materialize(index.phrase_matches(phrases))
        doc_lengths = materialize(index.lengths())
    matched_items = (
        matches.select("doc", "query_id")
        .distinct()
        .join(broadcast_if_small(ngrams.select("query_id", "item_id")), "query_id")
        .groupBy("doc")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = zeroifnull("n_hit")
    meets_threshold = (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return doc_lengths.join(
        _merge_match_spans(matches).join(matched_items, "doc"), "doc", "left"
    ).select(
        "doc",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that `detect_contamination` flags, leaving the rest unchanged."""
    contamination_df = detect_contamination(docs, benchmark)
    return exclude_documents(
        docs, document_key(), contamination_df.filter("contaminated")
    )


def _build_ngram_queries(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Build phrase queries from each item's distinct n-grams. Identical n-grams share a `query_id`."""
    items = benchmark.select("item_id", extract_terms("text").alias("words"))
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngram = explode(
        transform(starts, lambda start: F.slice("words", start, ngram_size))
    )
    ngrams = items.select("item_id", ngram.alias("terms")).filter(size("terms") > 0)
    return ngrams.distinct().withColumn("query_id", xxhash64("terms"))


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans and count the words covered."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        matches.withColumn("opens", col("start") > previous_max_end)
        .withColumn("stretch", count_if("opens").over(doc_window))
        .groupBy("doc", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return merged_spans.groupBy("doc").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )
