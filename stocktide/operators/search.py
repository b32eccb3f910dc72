"""Rank documents for a batch of questions with BM25 (Robertson and Zaragoza, 2009).

A *document* is a row with a unique `document` name and its `content`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions import text
from stocktide.scaling.joins import broadcast_if_small
from stocktide.scaling.windows import top_n_per_group
from stocktide.sources.scratch import materialize

# BM25 term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Round scores to this precision so that floating-point summation order does not affect ranking.
SCORE_DECIMALS = 6


def question_terms(questions: DataFrame) -> DataFrame:
    """Tokenize questions into one row per `question_id` and distinct `term`."""
    return questions.select(
        "question_id", F.explode(text.terms(F.col("question"))).alias("term")
    )


def term_weights(documents: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Compute each query term's `idf` and its BM25 `weight` in every document that contains it.

    Each document is read and tokenized once. Tokens outside the query vocabulary are dropped
    before the shuffle; they count only toward document length.
    """
    vocabulary = broadcast_if_small(query_terms.select("term").distinct())
    term_counts = materialize(
        documents.select(
            "document", text.extract_words(F.col("content")).alias("words")
        )
        .withColumn("length", F.size("words"))
        .select(
            "document", "length", F.posexplode_outer("words").alias("position", "word")
        )
        .join(vocabulary, F.lower("word") == F.col("term"), "left")
        # Keep each document's first row so that corpus statistics include documents with no match.
        .filter(F.col("term").isNotNull() | (F.coalesce("position", F.lit(0)) == 0))
        .groupBy("document", "length", "term")
        .agg(F.count("*").alias("occurrences"))
    )
    doc_lengths = term_counts.select("document", "length").distinct()
    num_docs, mean_length = doc_lengths.agg(F.count("*"), F.avg("length")).first()
    postings = term_counts.dropna(subset="term")
    doc_freq = F.count("*")
    term_freq = F.col("occurrences")
    idf_by_term = postings.groupBy("term").agg(
        F.ln(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    relative_length = F.try_divide("length", F.lit(mean_length).cast("double"))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    weight = F.col("idf") * term_freq * (BM25_K1 + 1) / (term_freq + length_norm)
    postings_with_idf = postings.join(materialize(idf_by_term), "term")
    return postings_with_idf.select("document", "term", "idf", weight.alias("weight"))


def top_k_documents(
    weights: DataFrame, query_terms: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` documents per question, given `term_weights` and `question_terms`.

    Only documents with an essential term are candidates, but they are scored on all terms. The
    result is exact, and a common term such as "the" does not join every question to every document.
    """
    flagged_terms = materialize(_flag_essential_terms(query_terms, weights, count))
    candidates = weights.join(flagged_terms.filter("is_decisive"), "term").select(
        "question_id", "document"
    )
    scores = (
        candidates.distinct()
        .join(flagged_terms, "question_id")
        .join(weights, ["document", "term"])
        .groupBy("question_id", "document")
        .agg(F.sum("weight").alias("score"))
    )
    sort_order = [F.round("score", SCORE_DECIMALS).desc(), "document"]
    top_documents = top_n_per_group(scores, ["question_id"], sort_order, count)
    return top_documents.select("question_id", "position", "document", "score")


def search_corpus(corpus: DataFrame, questions: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` pages per question. Questions with no matching terms produce no rows."""
    query_terms = question_terms(questions)
    weights = term_weights(corpus.withColumnRenamed("slug", "document"), query_terms)
    return top_k_documents(weights, query_terms, count).withColumnRenamed(
        "document", "slug"
    )


def _flag_essential_terms(
    query_terms: DataFrame, weights: DataFrame, count: int
) -> DataFrame:
    """Flag essential terms as `is_decisive`; each of a question's top documents has at least one.

    Implements MaxScore (Turtle and Flood, 1995). A single term's top `count` weights give a lower
    bound on the top documents' scores. The lowest-weighted terms are non-essential as long as the
    cumulative sum of their maximum weights stays below that bound.
    """
    bounds = (
        top_n_per_group(weights, ["term"], [F.desc("weight")], count)
        .groupBy("term")
        .agg(
            F.max("weight").alias("greatest"),
            F.when(F.count("*") == count, F.min("weight"))
            .otherwise(0.0)
            .alias("assured"),
        )
    )
    question_window = Window.partitionBy("question_id")
    cumulative_upper_bound = F.sum("greatest").over(
        question_window.orderBy("greatest", "term")
    )
    score_threshold = F.max("assured").over(question_window) - 2 * 10**-SCORE_DECIMALS
    return query_terms.join(bounds, "term").select(
        "question_id",
        "term",
        (cumulative_upper_bound >= score_threshold).alias("is_decisive"),
    )
