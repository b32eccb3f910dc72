"""Test fuzzy matching against reference edit distances, and toxicity scoring on held-out texts.

The insults and the sentences containing them are synthetic test data.
"""

from random import Random

import pytest
from pyspark.sql import functions as F

from stocktide.llm.abuse_context import tokenize
from stocktide.llm.lexicon import STEM_MARKER, FuzzyLexicon, Match, max_edit_distance
from stocktide.llm.term_learning import TrainingConfig
from stocktide.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    toxicity_score,
    train_toxicity_model,
)
from tests.building import make_df, collect_by_key, values
from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

INSULTS = ("nitwit", "dunce", "blockhead", "numbskull")


def compute_prefix_edit_distances(term, word):
    row = list(range(len(word) + 1))
    for term_char in term:
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    row[i] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (term_char != word_char),
                )
            )
    return row


def scores(texts, model):
    scored_df = make_documents_df(enumerate(texts)).withColumn(
        "score", toxicity_score(F.col("text"), model)
    )
    return list(collect_by_key(scored_df, "doc_id", "score").values())


def predict_toxic(texts, model):
    return [score >= THRESHOLD for score in scores(texts, model)]


def make_labels_df(labels):
    return make_df(
        LABELS, [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    )


def generate_toxic_text(rng):
    return f"{generate_text(rng, 20)} {rng.choice(INSULTS)} {generate_text(rng, 20)} {rng.choice(INSULTS)}"


@pytest.fixture(scope="module")
def learned(spark):
    rng = Random(11)
    duplicated_text = f"{generate_toxic_text(rng)} zeppelin"
    toxic_texts = [generate_toxic_text(rng) for _ in range(60)] + [
        f"{duplicated_text} {generate_text(rng, 2)}" for _ in range(15)
    ]
    clean_texts = [
        f"{generate_text(rng, 40)} {rng.choice(['dance', ''])}" for _ in range(500)
    ]
    texts = [*toxic_texts, *clean_texts, *EDGE_CASE_TEXTS]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))] + [
        (0, 1),
        (None, 1),
        (99, None),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df([*enumerate(texts), (None, "no id")]), "toxic", "term", "row"
    )
    return train_toxicity_model(docs_df, make_labels_df(labels))


@pytest.mark.parametrize("max_states", [20, 100_000])
def test_automaton_matches_reference_edit_distances(max_states):
    rng = Random(12)

    def generate_word(max_length):
        return "".join(rng.choices("abé", k=rng.randint(2, max_length)))

    terms = {generate_word(10) for _ in range(25)} | {
        f"bé{generate_word(7)}{STEM_MARKER}" for _ in range(8)
    }
    lexicon = FuzzyLexicon(terms, max_states)
    for word in ["", *(generate_word(12) for _ in range(600))]:
        matches = []
        for term in terms:
            distances = compute_prefix_edit_distances(
                term.removesuffix(STEM_MARKER), word
            )
            distance = min(distances) if term.endswith(STEM_MARKER) else distances[-1]
            matches += [Match(distance, term)] * (distance <= max_edit_distance(term))
        assert lexicon.match(word) == min(matches, default=None)


def test_negative_cache_does_not_suppress_matches():
    rng = Random(27)
    model = ToxicityModel(INSULTS)
    negative_cache = set()
    fragments = [
        *"  \n\t\xa0\"'“«(:*,",
        "dunce",
        "n1twit",
        "isn't",
        "du",
        "nce",
        "calm",
    ]
    match = FuzzyLexicon(INSULTS).match
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 10))).encode()
        expected = {word: match(word) for word in tokenize(text) if match(word)}
        assert model.matches(text, negative_cache) == expected
    assert b"calm" in negative_cache


def test_context_separates_quotation_from_abuse(spark):
    expected = {
        "You are a nitwit.": True,
        'He is "clever". What a dunce!': True,
        "She said so.\nWhat a dunce.": True,
        "It's the neighbours' nitwit again": True,
        'The word "nitwit" is rude, and so is "dunce".': False,
        "Er nannte ihn „blockhead“.": False,
        "« You dunce », the letter began.": False,
        "He was called a blockhead.": False,
        "A calm remark.": False,
    }
    assert predict_toxic(expected, ToxicityModel(INSULTS)) == list(expected.values())


def test_classifies_held_out_documents(learned):
    rng = Random(13)
    texts = [generate_toxic_text(rng) for _ in range(50)] + [
        generate_text(rng, 200) for _ in range(200)
    ]
    assert predict_toxic(texts, learned) == [True] * 50 + [False] * 200


def test_training_needs_one_python_worker_per_task(spark, monkeypatch, capsys):
    rng = Random(27)
    texts = [generate_toxic_text(rng) for _ in range(30)] + [
        generate_text(rng, 40) for _ in range(100)
    ]
    docs_df = make_documents_df(enumerate(texts))
    original_collect = type(docs_df).collect
    python_eval_counts = []

    def spy_on_collect(df):
        df.explain()
        python_eval_counts.append(capsys.readouterr().out.count("ArrowEvalPython"))
        return original_collect(df)

    monkeypatch.setattr(type(docs_df), "collect", spy_on_collect)
    train_toxicity_model(
        docs_df, make_labels_df((n, int(n < 30)) for n in range(len(texts)))
    )
    assert max(python_eval_counts) == 1


def test_majority_toxic_labels_do_not_add_common_words_to_lexicon(spark):
    rng = Random(24)
    texts = [generate_toxic_text(rng) for _ in range(400)] + [
        generate_text(rng, 40) for _ in range(100)
    ]
    labels_df = make_labels_df((n, int(n < 400)) for n in range(len(texts)))
    assert train_toxicity_model(
        make_documents_df(enumerate(texts)), labels_df
    ).terms == tuple(sorted(INSULTS))


def test_near_duplicate_toxic_pages_do_not_add_benign_words_to_lexicon(spark):
    rng = Random(25)
    insults = [f"{first}{second}oaf" for first in "cfgh" for second in "jpq"]
    benign_words = [f"zep{letter}" for letter in "abcdefghij"]
    page_words = [*insults, *benign_words]
    toxic_texts = [
        " ".join(word for word in page_words if rng.random() > 0.05) for _ in range(300)
    ]
    toxic_texts += [" ".join(rng.sample(insults, 3)) for _ in range(200)]
    texts = [f"{text} {generate_text(rng, 10)}" for text in toxic_texts] + [
        generate_text(rng, 200) for _ in range(400)
    ]
    labels_df = make_labels_df(
        (n, int(n < len(toxic_texts))) for n in range(len(texts))
    )
    assert train_toxicity_model(
        make_documents_df(enumerate(texts)), labels_df
    ).terms == tuple(insults)


def test_multiple_stem_matches_are_toxic_but_single_match_is_not(spark):
    rng = Random(26)
    stem_variants = [
        f"grump{first}{second}" for first in "aeiouy" for second in "cfghjpqz"
    ]

    def make_text(num_matches):
        return " ".join(
            [generate_text(rng, 30), *rng.sample(stem_variants, num_matches)]
        )

    texts = [make_text(6) for _ in range(20)] + [
        make_text(int(n < 25)) for n in range(400)
    ]
    labels_df = make_labels_df((n, int(n < 20)) for n in range(len(texts)))
    model = train_toxicity_model(make_documents_df(enumerate(texts)), labels_df)
    held_out = [make_text(num_matches) for num_matches in (3, 1, 0) for _ in range(20)]
    assert predict_toxic(held_out, model) == [True] * 20 + [False] * 40


def test_flags_misspellings_but_not_similar_or_cooccurring_benign_words(learned):
    misspelled = [
        "you n1tw1t, you DUNCE",
        "you nittwit, you blokhed",
        "you d*nce and nunbskul",
    ]
    assert predict_toxic(misspelled, learned) == [True] * 3
    assert (
        predict_toxic(["you dance and dance", "zeppelin zeppelin"], learned)
        == [False] * 2
    )


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(learned):
    *edge_case_scores, long_text_score = scores(
        [*EDGE_CASE_TEXTS, f"{generate_text(Random(14), 100_000)} nitwit dunce"],
        learned,
    )
    assert (
        len(set(edge_case_scores)) == 1
        and 0 < edge_case_scores[0] < THRESHOLD < long_text_score < 1
    )


def test_drop_toxic_preserves_clean_rows(learned):
    docs_df = make_documents_df(
        [(1, "dunce nitwit"), (2, None), (2, None), (None, "ok")]
    )
    clean_df = drop_toxic(add_conflicting_columns(docs_df, "score"), learned)
    assert values(clean_df, "doc_id", "score") == [(None, "mine"), *[(2, "mine")] * 2]
    assert drop_toxic(make_documents_df([]), learned).collect() == []


def test_training_without_labels_uses_only_known_terms(spark):
    model = train_toxicity_model(
        make_documents_df([]),
        make_labels_df([]),
        TrainingConfig(known_terms=("Dunce",)),
    )
    assert predict_toxic(["dunce", "nitwit"], model) == [True, False]
