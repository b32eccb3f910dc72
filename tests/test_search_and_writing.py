"""Tests for search, question answering and topic page generation, using synthetic pages."""

import math
import re
from collections import Counter
from random import Random

import pytest

from stocktide.operators import wiki
from stocktide.operators.answers import NO_ANSWER, answer_questions
from stocktide.operators.corpus import get_latest_pages
from stocktide.operators.search import top_k_documents, search_corpus
from stocktide.operators.topics import generate_topic_pages
from stocktide.plans.pages import draft_topic_pages
from stocktide.queries import knowledge
from stocktide.queries.starting_points import read_corpus
from stocktide.sources.inputs import read_input
from stocktide.sources.tables import (
    CORPUS,
    QUESTIONS,
    SCRAPED_PAGES,
    PENDING_TOPICS,
    WIKI_PAGES,
)
from tests.building import make_df, collect_by_key, make_page, values
from tests.comparing import assert_same_rows

HOLIDAY = "# Holiday\r\n\r\n| Year | Units |\r\n\r\n- Holiday demand peaks in December, up 4.5%\r\n"
FREIGHT = (
    "Ships are slow. Ocean freight adds [three weeks](https://x.example) to lead time."
)
PAGES = {
    "freight": f"# Freight\n\n{FREIGHT}",
    "holiday": HOLIDAY,
    "copy": HOLIDAY,
    "gifts": "Sets sell well. Gift sets drive holiday demand for lounge wear.",
    "swim": "Swim demand peaks in June and fades by August.",
    "broken": "Holiday freight demand: page not found.",
    "blank": " \n",
}


def make_corpus_df(pages):
    return get_latest_pages(
        make_df(SCRAPED_PAGES, [make_page(url, text) for url, text in pages.items()])
    )


def make_questions_df(*questions):
    return make_df(
        QUESTIONS,
        [{"question_id": n, "question": text} for n, text in enumerate(questions)],
    )


def make_wiki_pages_df(**bodies):
    return make_df(
        WIKI_PAGES, [{"wiki_path": path, "body": body} for path, body in bodies.items()]
    )


def strip_markup(markdown):
    return re.sub(r"!?\[([^\[\]]*)\]\([^()]*\)", r"\1", markdown).replace("**", "")


def test_bm25_score_matches_hand_calculated_value(spark):
    corpus_df = make_corpus_df(
        {"a": "Café, café; tea", "b": "tea-time", "no words": "…"}
    )
    idf = math.log(1 + (3 - 1 + 0.5) / (1 + 0.5))
    expected_score = idf * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 3 / (5 / 3)))
    results_df = search_corpus(
        corpus_df, make_questions_df("CAFÉ café cafe?", None, "?!")
    )
    assert values(results_df) == [(0, 1, "a", pytest.approx(expected_score))]


def test_search_indexes_full_page_and_breaks_ties_by_slug(spark):
    corpus_df = make_corpus_df(
        {"long": "filler " * 100_000 + "needle"} | dict.fromkeys("cba", "thread")
    )
    results_df = search_corpus(
        corpus_df, make_questions_df("needle", "thread"), count=2
    )
    assert values(results_df, "question_id", "position", "slug") == [
        (0, 1, "long"),
        (1, 1, "a"),
        (1, 2, "b"),
    ]


@pytest.mark.parametrize("count", [1, 4])
def test_top_k_with_term_pruning_matches_exhaustive_scoring(spark, count):
    rng = Random(2)
    # More frequent terms get lower weights; integer weights produce many tied scores.
    weights = {
        (f"page {page_id:02d}", term): rng.randint(1, rarity)
        for page_id in range(60)
        for rarity, term in enumerate("abcdefgh", start=1)
        if rng.random() < rarity**-1.5
    }
    queries = [rng.sample("abcdefgh", rng.randint(1, 6)) for _ in range(80)]
    expected = []
    for question_id, terms in enumerate(queries):
        scores = Counter()
        for (document, term), weight in weights.items():
            scores[document] += weight * (term in terms)
        top_hits = (+scores).most_common(count)
        expected += [
            (question_id, rank, *hit) for rank, hit in enumerate(top_hits, start=1)
        ]

    weight_rows = [(*key, float(weight)) for key, weight in weights.items()]
    term_rows = [
        (question_id, term)
        for question_id, terms in enumerate(queries)
        for term in terms
    ]
    results_df = top_k_documents(
        spark.createDataFrame(
            weight_rows, "document string, term string, weight double"
        ),
        spark.createDataFrame(term_rows, "question_id bigint, term string"),
        count,
    )
    assert values(results_df) == expected


def test_answers_quote_and_cite_relevant_sentences(spark):
    wiki_df = make_wiki_pages_df(
        notes="---\ntitle: zebra\n---\n# Notes\n\nMarkdowns start in January."
    )
    questions_df = make_questions_df(
        "How slow is ocean freight?", "Markdowns?", "zebra", None
    )
    answers_df = answer_questions(questions_df, make_corpus_df(PAGES), wiki_df)
    assert collect_by_key(
        answers_df, "question_id", "answered", "answer", "sources", "unmatched_terms"
    ) == {
        0: (
            True,
            "Ocean freight adds three weeks to lead time. [freight.md] "
            "Ships are slow. [freight.md]",
            ["freight.md"],
            ["how", "is"],
        ),
        1: (True, "Markdowns start in January. [notes]", ["notes"], []),
        2: (False, NO_ANSWER, [], ["zebra"]),
        3: (False, NO_ANSWER, [], []),
    }


def test_answer_covers_each_query_term_without_repetition(spark):
    pages = {
        "a": "Denim is up. Denim is blue. Denim fades.",
        "b": "**Wool** sells.",
        "c": "Wool?",
    }
    (answer,) = answer_questions(
        make_questions_df("denim wool"), make_corpus_df(pages), make_wiki_pages_df()
    ).collect()
    assert (
        answer.answer == "Denim fades. [a.md] Wool? [c.md]"
        and not answer.unmatched_terms
    )


def test_answers_use_tables_headings_and_articles_containing_not_found(spark):
    pages = {
        "table": "| Year | Revenue |\n|---|---|\n| 2023 | -5.1% |",
        "heading": "## Linen sold out",
        "article": "Researchers have not found a summer peak.",
        "sound": "Wool sells.",
        "error": "Wool wool: not found",
        **{f"links{n}": "[x](https://velvet.example/velvet)" for n in range(6)},
        "velvet": "Of the many cloths that were shown this year, velvet did best.",
    }
    questions_df = make_questions_df(
        "revenue 2023", "linen", "summer", "wool", "velvet"
    )
    answers_df = answer_questions(
        questions_df, make_corpus_df(pages), make_wiki_pages_df()
    )
    assert collect_by_key(answers_df, "question_id", "answer") == {
        0: "2023 | -5.1% [table.md] Year | Revenue [table.md]",
        1: "Linen sold out [heading.md]",
        2: "Researchers have not found a summer peak. [article.md]",
        3: "Wool sells. [sound.md]",
        4: f"{pages['velvet']} [velvet.md]",
    }


def test_sample_answers_quote_sources_verbatim(spark, small_data):
    text_by_source = {
        f"{row.slug}.md": row.content
        for row in read_corpus(spark, small_data).collect()
    }
    text_by_source |= collect_by_key(
        read_input(spark, small_data, WIKI_PAGES), "wiki_path", "body"
    )
    answers = knowledge.question_answering(spark, small_data).collect()
    assert len(answers) == 100 and sum(row.answered for row in answers) >= 90
    for row in filter(lambda row: row.answered, answers):
        quotes = re.findall(r"(.+?) \[([^\[\]]+\.md)\] ?", row.answer)
        assert {source for _, source in quotes} == set(row.sources)
        assert all(
            sentence in strip_markup(text_by_source[source])
            for sentence, source in quotes
        )


def test_topic_page_keeps_valid_citations_and_adds_sources_by_title_search(spark):
    topics_df = make_wiki_pages_df(
        peak="---\ntitle: Holiday\nsources:\n"
        "  - freight.md\n  - broken.md\n  - blank.md\n  - lost.md\n---\n",
        obscure="# Zebra",
    )
    (draft,) = generate_topic_pages(topics_df, make_corpus_df(PAGES)).collect()
    assert draft.sources == ["freight.md", "copy.md", "gifts.md"]
    assert draft.summary == "Holiday demand peaks in December, up 4.5%"
    assert "## Freight\n\nShips are slow. Ocean freight adds three weeks" in draft.body


def test_suspected_error_pages_rank_last_and_pending_topics_are_reported(
    warehouse, caplog
):
    with warehouse.publish() as txn:
        txn.replace(CORPUS, make_corpus_df(PAGES))
    drafts_df = draft_topic_pages(
        warehouse, make_wiki_pages_df(peak="# Holiday", obscure="# Zebra")
    )
    assert values(drafts_df, "sources") == [["copy.md", "gifts.md", "broken.md"]]
    assert values(warehouse.read(PENDING_TOPICS)) == ["obscure"]
    assert "too few sources for 1 topics" in caplog.text


def test_generated_pages_round_trip_and_pass_citation_check(spark, small_data):
    drafts_df = knowledge.wiki_synthesis(spark, small_data)
    corpus_df = read_corpus(spark, small_data)
    assert drafts_df.count() == read_input(spark, small_data, WIKI_PAGES).count()
    columns = ("wiki_path", "title", "updated", "sources")
    pages_df = drafts_df.select("wiki_path", "body")
    assert_same_rows(
        wiki.parse_front_matter(pages_df).select(*columns), drafts_df.select(*columns)
    )
    assert set(
        values(wiki.citation_check(pages_df, corpus_df), "missing", "passed")
    ) == {(0, True)}

    text_by_slug = collect_by_key(corpus_df, "slug", "content")
    for summary, sources in values(drafts_df, "summary", "sources"):
        cited_texts = [text_by_slug[name.removesuffix(".md")] for name in sources]
        assert len(set(cited_texts)) == len(cited_texts) and "\n" not in summary
        assert any(summary in strip_markup(text) for text in cited_texts)
