"""Question answering over the wiki and the corpus.

Answers are extractive: every sentence is quoted from a page and cites that page, so a reader can
verify it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions import front_matter, text
from stocktide.functions.arithmetic import array_sum
from stocktide.operators import search
from stocktide.operators.corpus import prepare_documents
from stocktide.scaling.windows import top_n_per_group
from stocktide.sources.scratch import materialize

NO_ANSWER = "The knowledge base has nothing on this question."

DOCUMENTS_PER_QUESTION = 5
SENTENCES_PER_ANSWER = 3
# Score multiplier for matches on suspected error pages.
SUSPECT_WEIGHT = 0.25


def answer_questions(
    questions: DataFrame, corpus: DataFrame, wiki: DataFrame
) -> DataFrame:
    """Build a short, cited answer to each question from the top-ranked wiki and corpus pages.

    Each answer consists of the sentences, headings and table rows that together cover the
    question's highest-IDF terms. Retrieval and extraction use the same text, so every match is
    quotable. `unmatched_terms` lists the query terms missing from the answer. The corpus is scanned
    twice, for retrieval and for extraction, so it should be a stored table.
    """
    quotes = _select_best_sentences(
        _retrieve_passages(questions, _union_documents(corpus, wiki))
    )
    sorted_quotes = F.sort_array(
        F.collect_list(F.struct("position", "sentence", "source"))
    )
    answers = quotes.groupBy("question_id").agg(sorted_quotes.alias("quotes"))

    quotes_col = F.col("quotes")
    cited_quotes = F.transform(
        quotes_col, lambda q: F.format_string("%s [%s]", q.sentence, q.source)
    )
    query_terms = text.terms(F.concat_ws(" ", "question"))
    answer_terms = text.terms(F.concat_ws(" ", quotes_col.sentence))
    return questions.join(answers, "question_id", "left").select(
        "question_id",
        "question",
        quotes_col.isNotNull().alias("answered"),
        F.coalesce(F.array_join(cited_quotes, " "), F.lit(NO_ANSWER)).alias("answer"),
        F.coalesce(F.array_distinct(quotes_col.source), F.array()).alias("sources"),
        F.array_except(query_terms, answer_terms).alias("unmatched_terms"),
    )


def _union_documents(corpus: DataFrame, wiki: DataFrame) -> DataFrame:
    """Union corpus and wiki pages, tagging each with its section because names can collide."""

    def build_document_key(section: str, name_col: str, weight: Column) -> Column:
        fields = {"section": F.lit(section), "name": F.col(name_col), "trust": weight}
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    weight = F.when(F.col("is_suspect"), SUSPECT_WEIGHT).otherwise(1.0)
    raw_pages = prepare_documents(corpus).select(
        build_document_key("raw", "document", weight), "content"
    )
    body = front_matter.strip_front_matter(F.col("body"))
    wiki_pages = wiki.select(build_document_key("wiki", "wiki_path", F.lit(1.0)), body)
    return raw_pages.union(wiki_pages).toDF("document", "content")


def _retrieve_passages(questions: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each question's top documents with `content` and a term-to-IDF map, `rarities`."""
    query_terms = search.question_terms(questions)
    plain_text_docs = documents.withColumn(
        "content", text.to_plain_text(F.col("content"))
    )
    weights = search.term_weights(plain_text_docs, query_terms)
    idf_by_term = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("term", "idf")))
    )
    query_idfs = (
        query_terms.join(weights.select("term", "idf").distinct(), "term")
        .groupBy("question_id")
        .agg(idf_by_term.alias("rarities"))
    )
    adjusted_weights = weights.withColumn(
        "weight", F.col("weight") * F.col("document.trust")
    )
    top_docs = search.top_k_documents(
        adjusted_weights, query_terms, DOCUMENTS_PER_QUESTION
    )
    return materialize(top_docs.join(query_idfs, "question_id")).join(
        documents, "document"
    )


def _select_best_sentences(passages: DataFrame) -> DataFrame:
    """Select the most relevant sentence per query term, then keep each question's top N by IDF."""
    term_idf = F.element_at("rarities", F.col("term"))
    matched_idfs = F.transform("found", lambda term: F.element_at("rarities", term))
    matched_terms = F.array_intersect(
        F.map_keys("rarities"), text.terms(F.col("sentence"))
    )
    relevance = array_sum(matched_idfs) * F.col("document.trust")
    sentences = (
        passages.select("*", F.inline_outer(text.split_sentences(F.col("content"))))
        .withColumn("found", matched_terms)
        .withColumn("relevance", F.round(relevance, search.SCORE_DECIMALS))
        .withColumn("term", F.explode_outer("found"))
        .dropna(subset="term")
        .withColumnRenamed("position", "document_no")
    )
    relevance_order = [
        F.desc("relevance"),
        F.desc("is_prose"),
        "document_no",
        "sentence",
    ]
    quotes = (
        top_n_per_group(sentences, ["question_id", "term"], relevance_order, 1)
        .groupBy(
            "question_id",
            "sentence",
            "relevance",
            F.col("document.name").alias("source"),
        )
        .agg(F.max(term_idf).alias("rarity"))
    )
    idf_order = [F.desc("rarity"), F.desc("relevance"), "sentence"]
    return top_n_per_group(quotes, ["question_id"], idf_order, SENTENCES_PER_ANSWER)
