"""Test quality rule counts against a Python reference, and filtering on hosts of known quality."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from stocktide.llm.host_quality import (
    QualityRules,
    estimate_beta_prior,
    evaluate_document_quality,
    apply_quality_rules,
)
from tests.building import collect_by_key, settings, values
from tests.llm.corpus import (
    FORCE_SKEW_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
GOOD = generate_text(Random(0), 40)
BAD = "too short"


def counts_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_rule_counts_match_brute_force(spark):
    rng, fragments = Random(5), ["a ", "b ", "a\n", "#🧵 ", "\n", " \n", "b\r\n"]
    threshold_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts = [
        *EDGE_CASE_TEXTS,
        threshold_text,
        generate_text(rng, 60_000),
        "same " * 60_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(400)]
    actual = collect_by_key(
        evaluate_document_quality(make_documents_df(enumerate(texts))),
        "doc_id",
        *COUNTS,
    )
    assert actual == dict(enumerate(map(counts_of, texts)))
    assert actual[texts.index(threshold_text)][-2:] == (10, False)


@pytest.mark.parametrize("changes", [{}, FORCE_SKEW_CONF])
def test_drops_good_pages_from_spam_host_but_not_from_small_host(spark, changes):
    page_counts = {"spam": (10, 90), "small": (1, 2), None: (1, 30)}
    page_counts |= {f"sound{i}": (18, 2) for i in range(20)}
    pages = [
        (text, host)
        for host, (n_good, n_bad) in page_counts.items()
        for text in [GOOD] * n_good + [BAD] * n_bad
    ]
    rows = [(i % 50 or None, text, None, host) for i, (text, host) in enumerate(pages)]
    docs_df = add_conflicting_columns(
        make_documents_df(rows), "host", "words", "kept", "n_words", "_salt"
    )
    with settings(spark, changes):
        actual = Counter(values(evaluate_document_quality(docs_df), "host", "kept"))
    assert actual.total() == len(rows)
    assert [actual[host, True] for host in ("spam", "small", None, "sound0")] == [
        0,
        1,
        1,
        18,
    ]


def test_normalizes_urls_to_hosts(spark):
    host_by_source = {
        "HTTPS://user@WWW.Shop.example:80/a?b": "shop.example",
        "http://shop.example#top": "shop.example",
        " Crawl-7 ": "crawl-7",
        "": None,
    }
    docs_df = make_documents_df(
        (doc_id, GOOD, None, source) for doc_id, source in enumerate(host_by_source)
    )
    actual = collect_by_key(
        apply_quality_rules(docs_df, "source", QualityRules()), "doc_id", "host"
    )
    assert actual == dict(enumerate(host_by_source.values()))


def test_estimated_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 4000)
    rows = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts))).tolist(),
    )
    hosts_df = spark.createDataFrame(list(rows), "host_docs long, host_failures long")
    assert estimate_beta_prior(hosts_df) == pytest.approx((0.2, 15), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(make_documents_df([])).collect() == []


def test_plan_splits_text_once_without_python_udfs_or_shuffles(
    spark, tiny_data, capsys
):
    docs_df = spark.read.parquet(f"{tiny_data}/documents.parquet")
    apply_quality_rules(docs_df, "source", QualityRules()).explain()
    plan = capsys.readouterr().out
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1
    assert "Python" not in plan and "Exchange" not in plan
