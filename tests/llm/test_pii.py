"""Test PII detection against reference regexes, and weak supervision against simulated labelers.

All names, addresses, numbers and credentials in this file are synthetic.
"""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktide.llm.pii import mask_pii, detect_pii_spans, train_span_classifier
from stocktide.llm.weak_supervision import fit_classifier, fit_label_model
from tests.building import collect_by_key, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

CARD = "4111 1111 1111 1111"
MASKING_CASES = {
    "🧵 write to kim.lee+a@mail.example.org.": "🧵 write to [EMAIL].",
    f"10.0.0.255, {CARD} or +1 (202) 555-0143": "[IP], [CARD] or [PHONE]",
    "me@10.1.2.3 overlaps": "[EMAIL] overlaps",
    "Contact John Quill or ask Dr. Vexley": "Contact [NAME] or ask [NAME]",
    "call 202-555-0143, SSN 123-45-6789": "call [PHONE], SSN [NATIONAL_ID]",
    "born on 1990-04-05, lives at 12 Old Mill Road": "born on [BIRTH_DATE], lives at [ADDRESS]",
    "password=made0up1for2the3test": "password=[SECRET]",
}
NON_PII_TEXTS = [
    "The General Public License. And And And. Quarterly Report",
    "version 1.2.300.4 of 2020-01-02, order 4111111111111112, up +3.25",
    "commit 0123456789abcdef0123456789abcdef",
]


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_rule_based_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifier(spark):
    return train_span_classifier(
        make_documents_df(
            enumerate([*MASKING_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS] * 3)
        )
    )


def mask_texts(texts, classifier):
    masked_df = mask_pii(make_documents_df(enumerate(texts)), classifier)
    return list(collect_by_key(masked_df, "doc_id", "text").values())


def test_rule_based_spans_match_reference_regexes_on_random_text(classifier):
    rng = Random(15)
    fragments = [
        *"..@@+ -_(a1é🧵\n",
        "25",
        "256",
        "0007",
        "1.2.3",
        "a@b.c",
        "+1 202",
        "555 0143",
        CARD,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    spans_col = detect_pii_spans(F.col("text"), classifier)
    spans_by_doc = collect_by_key(
        make_documents_df(enumerate(texts)).withColumn("spans", spans_col),
        "doc_id",
        "spans",
    )
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_doc[doc_id] if span.certain
        ] == find_rule_based_spans(text), text
    assert {span.kind for spans in spans_by_doc.values() for span in spans} >= set(
        REFERENCE_RULES
    )


def test_masks_pii_without_false_positives(classifier):
    clean_texts = [*NON_PII_TEXTS, *EDGE_CASE_TEXTS, generate_text(Random(16), 500)]
    assert mask_texts([*MASKING_CASES, *clean_texts], classifier) == [
        *MASKING_CASES.values(),
        *clean_texts,
    ]


def test_handles_long_repetitive_texts_without_truncation(classifier):
    repetitive_texts = [
        "x" * 300_000 + "@",
        "12" * 150_000,
        "1 2 " * 75_000,
        "Aa " * 50_000,
    ]
    actual = mask_texts([*repetitive_texts, "é a@b.org " * 10_000], classifier)
    assert actual == [*repetitive_texts, "é [EMAIL] " * 10_000]


def test_masking_preserves_rows_and_schema(classifier):
    docs_df = add_conflicting_columns(
        make_documents_df([(None, "a@b.org!"), (1, None), (1, None)]), "spans", "votes"
    )
    masked_df = mask_pii(docs_df, train_span_classifier(docs_df))
    assert masked_df.dtypes == docs_df.dtypes
    assert values(masked_df, "doc_id", "text", "n_chars", "spans") == [
        (None, "[EMAIL]!", 8, "mine"),
        *[(1, None, None, "mine")] * 2,
    ]


def test_classifier_falls_back_to_priors_without_training_data(spark):
    untrained = train_span_classifier(make_documents_df([]))
    assert mask_texts([*MASKING_CASES, *NON_PII_TEXTS], untrained) == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
    ]
    assert mask_texts([], untrained) == []


def test_em_recovers_reliability_of_simulated_labelers():
    rng = np.random.default_rng(0)
    fire_rates = np.array([[0.02, 0.05, 0.45, 0.7, 0.6], [0.8, 0.6, 0.5, 0.03, 0.05]])
    true_labels = (rng.random(20_000) < 0.4).astype(int)
    votes = (rng.random((len(true_labels), 5)) < fire_rates[true_labels]).astype(int)
    groups = np.zeros_like(true_labels)
    signs = np.array([1, 1, 1, -1, -1])
    model = fit_label_model(groups, votes, np.ones(len(true_labels)), signs, 1)
    assert np.abs(model.fire_rates - fire_rates).max() < 0.07
    majority_accuracy = np.mean((votes @ signs > 0) == true_labels)
    assert (
        np.mean((model.chances(groups, votes) > 0.5) == true_labels)
        > majority_accuracy + 0.02
    )


def test_classifier_fits_soft_labels_and_keeps_prior_for_unseen_values():
    feature = np.array([0, 1, -1])
    soft_labels = np.array([0.9, 0.2, 0.5])
    (weights,) = fit_classifier(
        [feature], [np.array([0, 0, 3.0])], soft_labels, np.full(3, 1e5)
    )
    assert weights == pytest.approx([np.log(9), np.log(0.25), 3], abs=0.01)


def test_plan_has_no_python_udfs_or_shuffles(spark, classifier, tiny_data, capsys):
    mask_pii(spark.read.parquet(f"{tiny_data}/documents.parquet"), classifier).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
