"""A positional inverted index with exact phrase and proximity search, using only DataFrame APIs.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each word
is indexed by its 64-bit hash, called a *term*. Positions are zero-based word offsets in a document.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from candlewick.llm.corpus import document_key, prefilter_by_bitmap
from candlewick.operators.lookups import broadcast_if_small, prevent_broadcast
from candlewick.session import materialize

_WORD_PATTERN = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"
# Words are never empty, so this is a safe end-of-document marker. Its position is the word count.
_END_SENTINEL = ""
_POSTING_COLUMNS = ["fingerprint", "position", "term"]


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def _hash_term(word: Column) -> Column:
    # `lower` is far faster than `translate`, but would change non-ASCII letters too.
    ascii_lowered = when(octet_length(word) == length(word), lower(word))
    return xxhash64(
        ascii_lowered.otherwise(translate(word, ascii_uppercase, ascii_lowercase))
    )


def extract_terms(text: Column | str) -> Column:
    """Tokenize a text and return its hashed terms in order. Null text yields an empty array."""
    return transform(_tokenize(text), _hash_term)


def _filter_by_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return postings.join(broadcast_if_small(terms.toDF("term").distinct()), "term")


def _document_key() -> Column:
    return struct("doc_id", "fingerprint").alias("doc")


@dataclass(frozen=True)
class PositionalIndex:
    """An index of `(term, doc_id, fingerprint, position)` postings, stored as Parquet.

    Each input split is written as one file sorted by term, so building needs no shuffle and
    frequent words cause no skew. Queries have a unique, non-null `query_id` and `terms` from
    `extract_terms`. Matches have `query_id`, `doc` (see `document_key`), `start` and an exclusive
    `end` position. An empty query matches nothing, and a document that is duplicated in the
    input matches only once.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        queries: DataFrame | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "PositionalIndex":
        """Index the full text of each document and write the postings to a new folder at `path`.

        If `queries` is given, only their terms are stored, so the index can answer only those.
        """
        spark = docs.sparkSession
        # Exploding the key forces Spark to evaluate it once per document instead of once per word.
        keyed_docs = docs.select(
            inline(array(document_key(id_column, text_column))),
            col(text_column).alias("text"),
        )
        words = posexplode(concat(_tokenize("text"), array(lit(_END_SENTINEL))))
        postings = keyed_docs.select(
            "doc_id", "fingerprint", words.alias("position", "word")
        ).select(
            _hash_term(col("word")).alias("term"), "doc_id", "fingerprint", "position"
        )
        if queries is not None:
            sentinel_term = spark.range(1).select(_hash_term(lit(_END_SENTINEL)))
            postings = _filter_by_terms(
                postings, queries.select(explode("terms")).union(sentinel_term)
            )
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return `doc` and its word count, `n_words`, for every indexed row."""
        sentinels = self.postings.filter(col("term") == _hash_term(lit(_END_SENTINEL)))
        return sentinels.select(
            _document_key(), col("position").cast("long").alias("n_words")
        )

    def phrase_matches(self, queries: DataFrame) -> DataFrame:
        """Find every exact phrase match for each query.

        The posting lists of the two rarest terms are intersected first, each shifted by the term's
        offset in the phrase. Longer lists are then checked only for the candidate documents.
        """
        plans = self._rarest_first(queries)
        candidates = materialize(self._rarest_pair_starts(plans))
        expected_terms = candidates.join(broadcast_if_small(plans), "query_id").select(
            "query_id", "doc_id", "fingerprint", "start", "length", inline("slots")
        )
        candidate_postings = prefilter_by_bitmap(
            self.postings, candidates, col("fingerprint")
        )
        matched_terms = expected_terms.withColumn(
            "position", col("start") + col("offset")
        ).join(prevent_broadcast(candidate_postings), _POSTING_COLUMNS, "left_semi")
        match_counts = matched_terms.groupBy(
            "query_id", _document_key(), "start", "length"
        ).count()
        return match_counts.filter(col("count") == col("length")).select(
            "query_id", "doc", "start", (col("start") + col("length")).alias("end")
        )

    def proximity_matches(self, queries: DataFrame, slop: int) -> DataFrame:
        """Find every minimal span that contains all distinct words of a query, in any order.

        The span may be at most `slop` words longer than the query.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        plans = self._rarest_first(queries).select(
            "query_id",
            array_distinct("slots.term").alias("terms"),
            (col("length") + slop).alias("width"),
        )
        anchor_windows = self._around_rarest(plans)

        def build_span(start_posting: Column) -> Column:
            remaining = F.filter(
                "seen", lambda posting: posting["position"] >= start_posting["position"]
            )
            # The span ends at the first position where every distinct term has appeared.
            last_term = get(array_distinct(remaining["term"]), col("n_terms") - 1)
            last_index = array_position(remaining["term"], last_term).cast("int") - 1
            end = get(remaining["position"], last_index) + 1
            return struct(start_posting["position"].alias("start"), end.alias("end"))

        spans = anchor_windows.select(
            "query_id", "doc", "width", inline(transform("seen", build_span))
        )
        valid_spans = spans.filter(col("end") - col("start") <= col("width"))
        minimal_spans = valid_spans.groupBy("query_id", "doc", "end").agg(
            F.max("start").alias("start")
        )
        return minimal_spans.select("query_id", "doc", "start", "end")

    def _rarest_first(self, queries: DataFrame) -> DataFrame:
        """Return each query's `length` and its terms (`slots`) by ascending corpus frequency."""
        query_terms = queries.select(
            "query_id", posexplode("terms").alias("offset", "term")
        )
        term_counts = (
            _filter_by_terms(self.postings, query_terms.select("term"))
            .groupBy("term")
            .count()
        )
        term_entry = struct(zeroifnull("count").alias("frequency"), "offset", "term")
        plans = (
            query_terms.join(broadcast_if_small(term_counts), "term", "left")
            .groupBy("query_id")
            .agg(sort_array(collect_list(term_entry)).alias("slots"))
        )
        return materialize(plans.withColumn("length", size("slots")))

    def _rarest_pair_starts(self, plans: DataFrame) -> DataFrame:
        """Find candidate `start` positions where a phrase's two rarest terms have the right gap."""
        rarest = col("slots")[0]
        second_rarest = coalesce(get("slots", 1), rarest)
        probes = plans.select(
            "query_id",
            rarest["offset"].alias("offset"),
            rarest["term"].alias("rarest"),
            second_rarest["term"].alias("term"),
            (second_rarest["offset"] - rarest["offset"]).alias("gap"),
        )
        # Overlapping phrases usually share their rarest pair, so deduplicate before the lookup.
        pair_keys = ["rarest", "term", "gap"]
        candidate_pairs = self.postings.withColumnRenamed("term", "rarest").join(
            broadcast_if_small(probes.select(*pair_keys).distinct()), "rarest"
        )
        matched_pairs = candidate_pairs.withColumn(
            "position", col("position") + col("gap")
        ).join(
            prevent_broadcast(_filter_by_terms(self.postings, probes.select("term"))),
            _POSTING_COLUMNS,
            "left_semi",
        )
        start = (col("position") - col("gap") - col("offset")).alias("start")
        query_matches = matched_pairs.join(broadcast_if_small(probes), pair_keys)
        return query_matches.select(
            "query_id", "doc_id", "fingerprint", start
        ).distinct()

    def _around_rarest(self, plans: DataFrame) -> DataFrame:
        """Collect a query's postings (`seen`) within `width` of each occurrence of its rarest term.

        Positions are bucketed for the range join, so long documents produce no distant word pairs.
        """
        bucket = floor(col("position") / col("width"))
        rarest_terms = broadcast_if_small(plans.withColumn("term", col("terms")[0]))
        anchors = materialize(
            self.postings.join(rarest_terms, "term").drop("term").distinct()
        )
        probes = (
            anchors.withColumn("block", explode(sequence(bucket - 1, bucket + 1)))
            .withColumns({"anchor": col("position"), "n_terms": size("terms")})
            .withColumn("term", explode("terms"))
            .drop("position", "terms")
        )
        term_widths = plans.select(explode("terms").alias("term"), "width").distinct()
        candidate_postings = (
            prefilter_by_bitmap(self.postings, anchors, col("fingerprint"))
            .join(broadcast_if_small(term_widths), "term")
            .select(*_POSTING_COLUMNS, "width", bucket.alias("block"))
        )
        return (
            probes.join(
                prevent_broadcast(candidate_postings),
                ["fingerprint", "term", "width", "block"],
            )
            .filter(F.abs(col("position") - col("anchor")) < col("width"))
            .groupBy("query_id", _document_key(), "anchor", "width", "n_terms")
            .agg(sort_array(collect_set(struct("position", "term"))).alias("seen"))
        )
