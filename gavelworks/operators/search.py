"""Full-text search over hearing transcripts."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_repeat,
    array_size,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    transform,
)

from gavelworks.domain import COMPLETED, LANE_KEY
from gavelworks.functions.binding import named_struct, unpack
from gavelworks.functions.text import terms
from gavelworks.operators.skew import repartition_if_small, top_k, with_group_totals
from gavelworks.operators.transcripts import hearing_month, filter_nonempty_transcripts
from gavelworks.sources.folders import materialize

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def build_inverted_index(transcripts: DataFrame) -> DataFrame:
    """Build one posting per term and video: term frequency, first position, document frequency."""
    postings = (
        repartition_if_small(transcripts)
        .select("video_id", posexplode(terms(col("text"))).alias("pos", "term"))
        .groupBy("term", "video_id")
        .agg(
            count("*").cast("int").alias("occurrences"),
            (F.min("pos") + 1).alias("first_position"),
        )
    )
    return with_group_totals(
        materialize(postings, "postings"),
        ["term"],
        ["video_id"],
        n_videos=(F.sum, lit(1)),
    )


def compute_document_lengths(index: DataFrame) -> DataFrame:
    """Count the terms in each indexed transcript."""
    return index.groupBy("video_id").agg(F.sum("occurrences").alias("length"))


def rank_transcripts(
    transcripts: DataFrame, queries: list[str], limit: int = 10
) -> DataFrame:
    """Return the top videos for each query by BM25 score, ranked in `result_no`.

    No index is needed: transcripts are scanned once for all queries, and reduced to their length
    and matching terms before the ranking shuffle.
    """
    terms_by_query, query_terms = _tokenize_queries(transcripts.sparkSession, queries)

    def compute_doc_stats(tokens: Column) -> dict[str, Column]:
        return {
            "length": size(tokens),
            "hits": F.filter(tokens, lambda t: t.isin(query_terms)),
        }

    doc_stats = repartition_if_small(transcripts).select(
        "video_id", unpack(terms(col("text")), compute_doc_stats)
    )
    return _rank(
        materialize(doc_stats.filter("length > 0"), "search"),
        terms_by_query,
        query_terms,
        limit,
    )


def rank_indexed(
    index: DataFrame, doc_lengths: DataFrame, queries: list[str], limit: int = 10
) -> DataFrame:
    """Rank like `rank_transcripts`, reading only the query terms' postings from an index."""
    terms_by_query, query_terms = _tokenize_queries(index.sparkSession, queries)
    hits = flatten(collect_list(array_repeat("term", col("occurrences")))).alias("hits")
    matches = index.filter(col("term").isin(query_terms)).groupBy("video_id").agg(hits)
    return _rank(
        doc_lengths.join(matches, "video_id", "left"),
        terms_by_query,
        query_terms,
        limit,
    )


def with_hearing_details(ranked: DataFrame, videos: DataFrame) -> DataFrame:
    """Add the hearing slug and title to each search result."""
    joined = ranked.join(videos, col("video_id") == col("id"))
    return joined.select(
        "search_text", "result_no", "video_id", "score", "slug", "title"
    )


def build_search_documents(videos: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Build documents for a search service from completed videos and their transcripts."""
    texts = filter_nonempty_transcripts(transcripts).select(
        "video_id", "language", "text"
    )
    completed = videos.filter(col("status") == COMPLETED)
    return completed.join(texts, col("id") == col("video_id")).select(
        "video_id",
        *LANE_KEY,
        hearing_month(),
        "slug",
        "title",
        "hearing_date",
        "video_page_url",
        "language",
        "text",
    )


def _tokenize_queries(
    spark: SparkSession, queries: list[str]
) -> tuple[dict, list[str]]:
    """Return the distinct terms per query and overall, using the same tokenizer as transcripts."""
    if not queries:
        raise ValueError("Give at least one search")
    tokenized = transform(lit(queries), lambda query: array_distinct(terms(query)))
    terms_by_query = dict(
        zip(queries, spark.range(1).select(tokenized).first()[0], strict=True)
    )
    return terms_by_query, sorted(
        {term for tokens in terms_by_query.values() for term in tokens}
    )


def _rank(
    documents: DataFrame, terms_by_query: dict, query_terms: list[str], limit: int
) -> DataFrame:
    """Rank documents by BM25, given each one's `length` and query term occurrences (`hits`)."""
    n_documents, mean_length, *doc_freqs = documents.agg(
        count("*"),
        avg("length"),
        *(count_if(array_contains("hits", t)) for t in query_terms),
    ).first()
    idf = {
        term: math.log(1 + (n_documents - n + 0.5) / (n + 0.5))
        for term, n in zip(query_terms, doc_freqs, strict=True)
    }
    relative_length = col("length") / (mean_length or 1)
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)

    def score_term(term: str) -> Column:
        term_freq = array_size("hits") - array_size(array_remove("hits", term))
        return idf[term] * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)

    scores = (
        named_struct(
            search_text=lit(query), score=sum(map(score_term, tokens), lit(0.0))
        )
        for query, tokens in terms_by_query.items()
    )
    scored = documents.select("video_id", inline(array(*scores))).filter("score > 0")
    order_by = [F.round("score", 9).desc(), asc("video_id")]
    return top_k(scored, ["search_text"], order_by, limit, "result_no")
