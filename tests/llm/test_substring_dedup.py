"""Test substring deduplication against a brute-force index of all word n-grams."""

from collections import Counter
from random import Random

import pytest

from stocktide.llm.substring_dedup import (
    remove_duplicate_spans,
    find_duplicate_spans,
    deduplicate_substrings,
)
from tests.building import settings, values
from tests.llm.corpus import (
    FORCE_SKEW_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def find_duplicate_word_positions(rows, width):
    """Return each row's word positions covered by an n-gram that also occurs in a lower doc_id."""
    tokenized = [
        (doc_id, split_words(text) if doc_id is not None else [])
        for doc_id, text in rows
    ]
    ngrams_by_row = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for _, words in tokenized
    ]
    min_id_by_ngram = {}
    for (doc_id, _), ngrams in zip(tokenized, ngrams_by_row):
        min_id_by_ngram.update(
            {ngram: min(doc_id, min_id_by_ngram.get(ngram, doc_id)) for ngram in ngrams}
        )
    return [
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if min_id_by_ngram[ngram] < doc_id
            for i in range(width)
        }
        for (doc_id, _), ngrams in zip(tokenized, ngrams_by_row)
    ]


def assert_matches_brute_force(rows, width):
    expected = Counter()
    for (doc_id, text), duplicate_positions in zip(
        rows, find_duplicate_word_positions(rows, width)
    ):
        remaining_words = tuple(
            word
            for i, word in enumerate(split_words(text))
            if i not in duplicate_positions
        )
        expected[
            doc_id, remaining_words, len(split_words(text)), len(duplicate_positions)
        ] += 1
    actual = remove_duplicate_spans(make_documents_df(rows), width).collect()
    assert (
        Counter(
            (doc_id, tuple(split_words(text)), *counts)
            for doc_id, text, *counts in actual
        )
        == expected
    )


def generate_small_vocabulary_rows(seed):
    """Generate rows from a tiny vocabulary so the n-gram graph has many branches and cycles."""
    rng = Random(seed)
    texts = (
        " ".join(rng.choices("abc", [5, 2, 1], k=rng.randint(0, 60))) for _ in range(80)
    )
    return [(rng.choice([None, *range(-30, 30)]), text) for text in texts]


@pytest.mark.parametrize(("width", "changes"), [(1, {}), (4, FORCE_SKEW_CONF), (9, {})])
def test_handles_branches_cycles_and_duplicate_ids(spark, width, changes):
    rows = generate_small_vocabulary_rows(width)
    with settings(spark, changes):
        assert_matches_brute_force(rows + rows[:10], width)


def test_handles_duplicates_near_duplicates_and_passages_near_length_threshold(spark):
    rng = Random(6)
    original_words = split_words(generate_text(rng, 40_000))
    passage = split_words(generate_text(rng, 80))
    edited_words = [word if rng.random() > 0.02 else "edit" for word in original_words]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(original_words),
        "\n".join(original_words),
        " ".join(edited_words),
    ]
    texts += [
        f"{generate_text(rng, 20)} {' '.join(passage[:n_words])} x{n_words}"
        for n_words in (49, 50, 80, 51, 49, 80)
    ]
    assert_matches_brute_force(list(enumerate([*texts, "la " * 5000, "la " * 60])), 50)


def test_nonbranching_passage_yields_single_span_with_source_reference(spark):
    passage = generate_text(Random(7), 500)
    spans_df = find_duplicate_spans(
        make_documents_df([(8, f"one two {passage} end"), (3, f"start {passage}")])
    )
    assert values(spans_df.drop("origin")) == [(8, 2, 500, 3, 1)]


def test_verification_detects_hash_collisions(spark):
    rows = [
        (doc_id, text)
        for doc_id, (_, text) in enumerate(generate_small_vocabulary_rows(0))
    ]
    spans = values(
        find_duplicate_spans(make_documents_df(rows), 8, hash_bits=6),
        "doc_id",
        "start",
        "n_words",
    )
    covered_positions = {
        (doc_id, start + i) for doc_id, start, length in spans for i in range(length)
    }
    assert covered_positions == {
        (doc_id, i)
        for doc_id, positions in enumerate(find_duplicate_word_positions(rows, 8))
        for i in positions
    }


def test_deduplication_preserves_whitespace_and_columns_and_drops_only_emptied_documents(
    spark,
):
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b c y\tz a b c\n"),
        (3, "a b c"),
        (4, ""),
        (5, None),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(rows), "origin", "spans", "n_removed"
    )
    deduplicated_df = deduplicate_substrings(docs_df, 3)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id", "text", "n_chars", "origin", "spans") == [
        (1, "a b c", 5, "mine", "mine"),
        (2, " x\n\ny\tz", 7, "mine", "mine"),
        (4, "", 0, "mine", "mine"),
        (5, None, None, "mine", "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_documents_df([])).collect() == []
