"""Test the grouped prefix-filter join against all-pairs Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from keycadence.llm import jaccard, queries
from keycadence.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    run_reference_sql,
    documents,
    apply_random_edits,
    reference_components,
    random_text,
)
from tests.support import assert_same_rows, values


def brute_force_clusters(
    texts: list[str], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    def make_shingles(words: list[str]) -> set:
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }

    sets = [make_shingles(text.split()) for text in texts]
    edges = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    )
    components = reference_components(range(len(sets)), edges)
    return [(n, len(sets[n]), components[n]) for n in range(len(sets))]


def test_query_matches_reference_sql(spark, corpus_folder):
    result_df = queries.jaccard_classes(spark, corpus_folder)
    assert_same_rows(result_df, run_reference_sql(corpus_folder, "jaccard_classes"))


@pytest.mark.parametrize("threshold", ["3/4", "3/5"])
def test_small_sets_with_ties_and_transitive_links_match_brute_force(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    min_similarity = Fraction(threshold)
    alphabet = "abcdefghijklmnopqrstuvwxyz"[: 16 if threshold == "3/4" else 26]
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(400)]
    result_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), 1, float(min_similarity)
    )
    expected = brute_force_clusters(texts, 1, min_similarity)
    assert 50 < len({component for *_, component in expected}) < 380
    assert values(result_df, *result_df.columns) == expected


def test_finds_all_links_between_distinct_sets(spark):
    rng = random.Random(4)
    sets = [
        frozenset(rng.choices("abcdefghijkl", k=rng.randint(1, 9))) for _ in range(150)
    ]
    input_df = documents(spark, enumerate(map(" ".join, sets)))
    pairs_df, duplicates_df = jaccard.find_near_duplicate_links(
        input_df, shingle_words=1
    )
    canonical_ids = [sets.index(word_set) for word_set in sets]
    similarities = (
        (b, a, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(canonical_ids)), 2)
    )
    assert values(pairs_df, *pairs_df.columns) == sorted(
        row for row in similarities if row[2] >= 0.75
    )
    assert values(duplicates_df, *duplicates_df.columns) == [
        (n, c) for n, c in enumerate(canonical_ids) if n != c
    ]


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified in each pass."""
    counts, original_verify = [], jaccard._verified

    def count_and_verify(pairs, *args):
        counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    return counts


def test_large_near_duplicate_cluster_needs_linear_comparisons(spark, verified):
    rng = random.Random(2)
    original = random_text(rng, 200)
    boilerplate = random_text(rng, 40)
    texts = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(1500)]
    texts += [f"{boilerplate} {random_text(rng, 30)}" for _ in range(1500)]
    result_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert values(result_df, "component_id") == [0] * 1500 + list(range(1500, 3000))
    assert sum(verified) < 8 * 1500


def make_near_threshold_clusters(*sizes: int) -> list[str]:
    """Generate three near-duplicate clusters with inter-cluster similarity just under 0.7."""
    rng = random.Random(5)
    shared_text = random_text(rng, 130)
    sections = [random_text(rng, 35) for _ in range(3)]
    templates = [
        f"{prefix} {shared_text} {suffix}"
        for prefix, suffix in combinations(sections, 2)
    ]
    return [
        f"{templates[cluster]} copy{cluster}-{n}"
        for cluster, size in enumerate(sizes)
        for n in range(size)
    ]


def test_clusters_just_below_threshold_need_linear_comparisons(spark, verified):
    texts = make_near_threshold_clusters(300, 300, 300)
    result_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert values(result_df, "component_id") == [0] * 300 + [300] * 300 + [600] * 300
    assert sum(verified) < 4 * len(texts)


def test_finds_single_link_between_two_clusters(spark, verified):
    texts = make_near_threshold_clusters(100, 100, 150)
    # Each of these two documents matches only its own cluster and the other document.
    texts += [" ".join(texts[n].split()[:185] + [f"end{n}"] * 4) for n in (0, 100)]
    result_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    expected = brute_force_clusters(texts, 5, Fraction(3, 4))
    assert {component for *_, component in expected} == {0, 200}
    assert values(result_df, *result_df.columns) == expected
    assert verified[1] == 1


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    rng = random.Random(3)
    text_a = random_text(rng, 60)
    text_b = random_text(rng, 60)
    rows = [
        (5, text_a),
        (2, text_a.upper()),
        (2, text_a.upper()),
        (5, text_b),
        (9, text_b),
    ]
    rows += [
        (None, text_a),
        (None, text_a),
        (10, None),
        (11, None),
        (12, " "),
        (13, " "),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert values(deduplicated_df, "doc_id") == [2, 10, 11, 12, 13, None, None]
