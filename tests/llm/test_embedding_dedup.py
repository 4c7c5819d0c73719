"""Test the approximate nearest neighbor search against all-pairs cosine similarity."""

import numpy as np
import pytest

from keycadence.llm.embedding_dedup import (
    SearchConfig,
    tune_beam_width,
    cluster_embeddings,
)
from keycadence.llm.small_world import SmallWorld
from tests.llm.corpus import EMBEDDINGS, reference_components, with_conflicting_columns
from tests.support import make_df, values


def make_near_duplicate_vectors(count: int) -> np.ndarray:
    """Generate vectors, most of which have a near-duplicate.

    A third form a single cluster with cosine similarities on both sides of 0.98.
    """
    rng = np.random.default_rng(1)
    third = count // 3
    centroids = rng.normal(size=(third, 48))
    cluster_ids = np.concatenate(
        [np.zeros(third, int), rng.integers(0, third, 2 * third)]
    )
    noise = rng.normal(size=(len(cluster_ids), 48)) * rng.choice(
        [0, 0.05, 0.15], (len(cluster_ids), 1)
    )
    return rng.permutation(
        (centroids[cluster_ids] + noise) * rng.choice([1, 1, 30], (len(cluster_ids), 1))
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "shard_size", [10_000, 250], ids=["one shard", "several shards"]
)
def test_links_have_no_false_positives_and_high_recall(spark, shard_size):
    vectors = make_near_duplicate_vectors(1800)
    labels = np.arange(len(vectors)) % 3 // 2
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    expected = reference_components(range(len(vectors)), zip(*np.nonzero(adjacency)))

    input_df = make_df(spark, EMBEDDINGS, zip(range(len(vectors)), vectors, labels))
    result_df = cluster_embeddings(
        with_conflicting_columns(input_df), search=SearchConfig(shard_size=shard_size)
    )
    ids, n_links, components, is_kept = map(
        np.array, zip(*values(result_df, *result_df.columns))
    )
    assert ids.tolist() == list(expected) and np.array_equal(is_kept, ids == components)
    assert (
        n_links <= adjacency.sum(axis=1)
    ).all() and n_links.sum() >= 0.99 * adjacency.sum()
    assert all(
        expected[n] == expected[component] for n, component in zip(ids, components)
    )
    assert np.mean(components == list(expected.values())) >= 0.98


def test_beam_width_increases_until_recall_target_is_met():
    vectors = normalize_vectors(make_near_duplicate_vectors(6000)).astype(np.float32)
    queries, nodes = vectors[:3000], vectors[3000:]
    graph = SmallWorld.build(nodes, degree=6, beam=24)
    expected = (queries @ nodes.T >= 0.98).sum(axis=1)

    def recall(beam_width: int) -> float:
        rows = np.concatenate(
            [rows for rows, _ in graph.within(queries, 0.98, beam_width)]
        )
        return np.mean(
            np.bincount(rows, minlength=3000)[expected > 0] / expected[expected > 0]
        )

    beam_width = tune_beam_width(graph, queries, 0.98, SearchConfig(beam=1))
    assert [len(layer) for layer in graph.layers] == [3000, 500, 83, 13, 2]
    assert 1 < beam_width < 1000 and recall(1) < 0.97 <= recall(beam_width)


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    invalid_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons = [
        (20, [3.0, 4.0], None),
        (21, [3.0, 4.0], None),
        (22, [3.0, 4.0], 2),
        (23, [3.0], 1),
    ]
    singletons.append((24, [-3.0, -4.0], 1))
    duplicates = [
        (30, [3e300, 4e300], 1),
        (31, [3e-300, 4e-300], 1),
        *[(32, [3.0, 4.0], 1)] * 2,
    ]
    rows = [*invalid_rows, *singletons, *duplicates, (None, [3.0, 4.0], 1)]
    result_df = cluster_embeddings(
        make_df(spark, EMBEDDINGS, rows), search=SearchConfig(shard_size=1)
    )
    assert values(result_df, *result_df.columns) == [
        *((n, 0, n, True) for n, *_ in invalid_rows + singletons),
        *((n, 3, 30, n == 30) for n, *_ in duplicates),
        (None, 0, None, True),
    ]


def test_threshold_comparison_uses_double_precision(spark):
    angles = [0, np.arccos(0.98) - 1e-11, -np.arccos(0.98) - 1e-11]
    rows = [(n, [np.cos(angle), np.sin(angle)], 1) for n, angle in enumerate(angles)]
    assert values(
        cluster_embeddings(make_df(spark, EMBEDDINGS, rows)), "component_id"
    ) == [0, 0, 2]
