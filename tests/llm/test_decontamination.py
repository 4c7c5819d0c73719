"""Test the multi-pattern search against a brute-force comparison at every position."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from keycadence.llm import decontamination, queries
from keycadence.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    BENCHMARK,
    run_reference_sql,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_records, values


def brute_force_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[set[int], list[str]]:
    words = (text or "").split()
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = item_text.split()
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return hit_positions, sorted(str(item_id) for item_id in matched_ids - {None})


def random_letters(rng: random.Random, min_count: int, max_count: int) -> str:
    return " ".join(rng.choices("abcd", k=rng.randint(min_count, max_count)))


def test_query_matches_reference_sql(spark, corpus_folder):
    result = queries.benchmark_contamination(spark, corpus_folder).toArrow()
    assert_same_rows(
        result, run_reference_sql(corpus_folder, "benchmark_contamination")
    )
    assert 0 < sum(result["contaminated"].to_pylist()) < result.num_rows / 2


@pytest.mark.parametrize("part_bytes", [10**6, 400], ids=["one part", "several parts"])
def test_dense_overlapping_hits_with_null_and_duplicate_ids(spark, part_bytes):
    rng = random.Random(1)
    items = [(n % 20 or None, random_letters(rng, 3, 12)) for n in range(25)]
    rows = [(n % 90 or None, random_letters(rng, 0, 200)) for n in range(100)]
    rows += [*rows[:5], (7, None)]
    benchmark_df = with_conflicting_columns(
        make_df(spark, BENCHMARK, items + items[:3])
    )
    records = collect_records(
        find_contamination(documents(spark, rows), benchmark_df, 6, part_bytes)
    )

    def summarize_row(row: dict) -> tuple:
        positions = {
            i for span in row["spans"] for i in range(span["start"], span["end"])
        }
        assert len(positions) == row["n_hit"]
        return row["doc_id"], sorted(positions), row["items"]

    expected = [
        (doc_id, *brute_force_contamination(text, items, 6)) for doc_id, text in rows
    ]
    expected = [
        (doc_id, sorted(positions), item_ids)
        for doc_id, positions, item_ids in expected
    ]
    assert sorted(map(summarize_row, records), key=str) == sorted(expected, key=str)


def test_hash_collisions_are_resolved_by_exact_comparison(monkeypatch):
    monkeypatch.setattr(decontamination, "scramble", np.zeros_like)
    items = pa.table({"item_id": ["1", "2"], "text": ["a b c d", "b b c"]})
    hits = decontamination._BenchmarkMatcher(items, 3).hits(
        pa.array(["a b", "c b c d a", "a b d"])
    )
    assert hits.field("items").to_pylist() == [[], ["1"], []]


def test_skips_most_positions_in_uncontaminated_text(monkeypatch):
    rng = random.Random(2)
    items = pa.table({"item_id": ["1"], "text": [random_text(rng, 500)]})
    matcher = decontamination._BenchmarkMatcher(items, 10)
    visited = []
    (table,) = matcher.tables
    original = table._shift_places
    monkeypatch.setattr(
        table, "_shift_places", lambda w, pos: visited.extend(pos) or original(w, pos)
    )
    matcher.hits(pa.array([random_text(rng, 8000)]))
    assert len(visited) < 8000 / 6


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    rows = [(1, "x ONE, two; y"), (2, "one x two"), (None, None), (3, ""), (3, "")]
    input_df = documents(spark, rows)
    clean_df = drop_contaminated(
        input_df, make_df(spark, BENCHMARK, [(None, "one two")])
    )
    assert clean_df.dtypes == input_df.dtypes
    assert values(clean_df, "doc_id") == [2, 3, 3, None]
    assert not re.search(
        "Exchange|Join", clean_df._jdf.queryExecution().executedPlan().toString()
    )
    assert drop_contaminated(input_df, make_df(spark, BENCHMARK, [])).count() == len(
        rows
    )
