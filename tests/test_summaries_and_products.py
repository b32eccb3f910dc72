"""Tests for index summaries and the product catalog, using synthetic pages."""

import math
import re
from collections import Counter

import pytest

from stocktide.operators.products import product_catalog
from stocktide.operators.summaries import page_summaries
from stocktide.queries.knowledge import knowledge_index_summaries
from stocktide.queries.starting_points import read_corpus
from stocktide.sources.inputs import read_input
from stocktide.sources.tables import CORPUS, WIKI_PAGES
from tests.building import make_df, collect_by_key, make_page, values


def make_corpus_df(*pages):
    return make_df(CORPUS, [row | {"slug": row["url"]} for row in pages])


def terms(text):
    normalized = "".join(
        char if char.isalpha() or char.isdecimal() else " " for char in text
    )
    return [word.lower() for word in normalized.split() if len(word) <= 30]


def assert_summaries_match_sources(summaries_df, corpus_df, wiki_df):
    texts = {("raw", f"{row.slug}.md"): row.content for row in corpus_df.collect()}
    front_matter_pattern = re.compile(
        r"\A---[ \t\r]*\n.*?^---[ \t\r]*$", re.DOTALL | re.MULTILINE
    )
    texts |= {
        ("wiki", row.wiki_path): front_matter_pattern.sub("", row.body)
        for row in wiki_df.collect()
    }
    term_freqs = {
        key: Counter(terms(re.sub(r"\]\([^)\n]*\)", " ", text)))
        for key, text in texts.items()
    }
    doc_freqs = Counter(term for doc_terms in term_freqs.values() for term in doc_terms)
    actual = {
        (row.section, row.file_name): row.summary for row in summaries_df.collect()
    }
    assert actual.keys() == texts.keys()
    for key, summary in actual.items():
        tfidf = {
            term: tf * math.log(len(texts) / doc_freqs[term])
            for term, tf in term_freqs[key].items()
        }
        summary_terms = set(terms(summary))
        assert len(summary) <= 200 and summary == " ".join(summary.split())
        assert "|" not in summary and "](" not in summary
        assert summary_terms <= tfidf.keys() and len(summary_terms) >= min(
            5, len(tfidf)
        )
        max_tfidf = max(tfidf.values(), default=None)
        assert (
            max(map(tfidf.get, summary_terms)) == pytest.approx(max_tfidf)
            if tfidf
            else summary == ""
        )


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_summaries_use_top_tfidf_terms_from_source_page(spark, request, data):
    data_dir = request.getfixturevalue(data)
    wiki_df = read_input(spark, data_dir, WIKI_PAGES)
    assert_summaries_match_sources(
        knowledge_index_summaries(spark, data_dir),
        read_corpus(spark, data_dir),
        wiki_df,
    )


def test_summary_combines_opening_text_with_keywords_from_full_page(spark):
    text = "# Wool\n\n[Coats](https://x.example) sell well. "
    text += "More. " * 5000 + "| tweed | tweed |"
    long_words = " ".join(letter * 30 for letter in "abcdefg") + " " + "z" * 31
    corpus_df = make_corpus_df(
        make_page("a", text),
        make_page("copy", text),
        make_page("long", f"More {long_words}"),
    )
    wiki_df = make_df(
        WIKI_PAGES, [{"wiki_path": "w", "body": "---\ntitle: hidden\n---\nmore"}]
    )
    summaries_df = page_summaries(corpus_df, wiki_df)
    assert_summaries_match_sources(summaries_df, corpus_df, wiki_df)
    actual = collect_by_key(summaries_df, "file_name", "summary")
    assert actual["a.md"] == "Wool: Coats sell well. — tweed, Coats, sell, well, Wool"
    assert actual["copy.md"] == actual["a.md"]


def test_product_catalog_uses_first_listing_on_latest_page(spark):
    old_content = "[**Robe** $9](/robe) [**Tee** $5](/tee) [**Tee** $4](/tee)"
    new_content = (
        '[New ** Silk\n  robe ** from $ 3, $1,250.50 **Sale** $7](/robe "title")'
        "[**Robe** $1](/robe) [**No price**](/a) [No name $3](/b) [** ** $3](/c)"
        "[**No address** $3]() [**Cut** $3](/d\n)"
    )
    catalog_df = product_catalog(
        make_corpus_df(
            make_page("z", old_content, 1),
            make_page("a", new_content, 2, source="shop"),
        )
    )
    assert values(catalog_df) == [
        ("/robe", "Silk robe", 1250.5, "shop", 2),
        ("/tee", "Tee", 5, "daily", 1),
    ]
