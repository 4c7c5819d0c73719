"""Test seed-and-extend deduplication against a reference that tracks all earlier windows."""

import random

import pytest

from keycadence.llm import queries
from keycadence.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import run_reference_sql, documents, random_text
from tests.support import assert_same_rows, values


def reference_deduplicate_words(texts: list[str], window_size: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(str.split, texts):
        duplicate_positions = set()
        for pos in range(len(words) - window_size + 1):
            ngram = tuple(words[pos : pos + window_size])
            duplicate_positions.update(
                range(pos, pos + window_size) if ngram in seen else ()
            )
            seen.add(ngram)
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return deduplicated


def test_query_matches_reference_sql(spark, corpus_folder):
    result_df = queries.repeated_passages(spark, corpus_folder)
    assert_same_rows(result_df, run_reference_sql(corpus_folder, "repeated_passages"))


@pytest.mark.parametrize(("anchor", "seeds_per_salt"), [(3, 10**6), (1, 5), (9, 2)])
def test_removes_windows_matching_a_later_seed_occurrence(
    spark, anchor, seeds_per_salt
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(70))) for _ in range(150)]
    result_df = remove_repeats(
        documents(spark, enumerate(texts)), 9, anchor, seeds_per_salt
    )
    rows = values(result_df, "doc_id", "text", "n_words", "n_removed")
    assert [text.split() for _, text, *_ in rows] == reference_deduplicate_words(
        texts, 9
    )
    assert all(
        len(text.split()) == n_words - n_removed for _, text, n_words, n_removed in rows
    )


def test_repeated_spans_are_maximal_and_require_a_full_window(spark):
    words = [f"w{n}" for n in range(60)]
    texts = [words, ["x", *words[5:55], "y"], ["z", *words[:19], "q", *words[30:50]]]
    repeats_df = find_repeats(documents(spark, enumerate(map(" ".join, texts))))
    assert values(repeats_df, "doc_id", "start", "end", "source_id") == [
        (1, 1, 51, 0),
        (2, 21, 41, 0),
    ]


def test_preserves_whitespace_and_orders_null_and_duplicate_ids(spark):
    passage = random_text(random.Random(2), 30)
    rows = [
        (None, f"\ta  b\n{passage} c\n"),
        (4, passage),
        (4, passage),
        (5, None),
        (6, " "),
    ]
    result_df = remove_repeats(documents(spark, rows))
    assert values(result_df, "doc_id", "text") == [*rows[1:], (None, "\ta  b\nc\n")]
