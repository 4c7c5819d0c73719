"""Test the generic operators against brute-force references on heavily skewed inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id
from pytest import approx

from keycadence.operators import graphs, pairs
from keycadence.operators.differences import diff_rows
from keycadence.operators.effects import fit_item_effects
from keycadence.operators.graphs import connected_components, count_partners
from keycadence.operators.joins import null_safe_join, salted_join
from keycadence.operators.ordered import (
    agg_preceding,
    hash_sample,
    agg_following,
    agg_over_group,
    split_overlapping_chunks,
    with_row_number,
)
from keycadence.operators.pairs import compute_pair_sums
from keycadence.operators.quantiles import exact_quantiles
from keycadence.operators.segmentation import optimal_segment_lengths
from keycadence.operators.smoothing import with_exponential_smoothing
from tests.support import assert_same_rows, make_df, collect_records, values

SERIES_SCHEMA = {"group": "string", "step": "bigint", "value": "bigint"}
POINTS_SCHEMA = {"id": "bigint", "vector": "array<double>"}
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def pick() -> random.Random:
    return random.Random(11)


@pytest.fixture
def series(pick) -> list[tuple]:
    groups = pick.choices(["hot", None, *"abcdefgh"], [80, 5, *[1] * 8], k=2000)
    return [
        (group, step, pick.choice([None, *range(-9, 9)]))
        for step, group in enumerate(groups)
    ]


def get_max_task_share(df) -> float:
    partition_sizes = Counter(
        row["task"]
        for row in collect_records(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_aggregates_match_brute_force(spark, series):
    result_df = with_row_number(
        make_df(spark, SERIES_SCHEMA, series),
        ["group"],
        ["step"],
        "position",
        sum_before=agg_preceding("sum", "value"),
        step_before=agg_preceding("max", "step"),
        least_after=agg_following("min", "value"),
        size=agg_over_group("sum", lit(1)),
    )
    rows = sorted(
        collect_records(result_df), key=lambda row: (str(row["group"]), row["step"])
    )
    assert len(rows) == len(series)
    for _, group_rows in groupby(rows, key=lambda row: row["group"]):
        group = list(group_rows)
        for index, row in enumerate(group):
            following_values = [
                other["value"]
                for other in group[index + 1 :]
                if other["value"] is not None
            ]
            assert (row["position"], row["size"]) == (index + 1, len(group))
            assert row["sum_before"] == sum(
                other["value"] or 0 for other in group[:index]
            )
            assert row["step_before"] == (group[index - 1]["step"] if index else None)
            assert row["least_after"] == min(following_values, default=None)


def test_row_number_spreads_near_duplicate_rows_across_tasks(spark, configure):
    configure(FORCE_SHUFFLE_CONF)
    near_duplicates_df = spark.range(20_000).selectExpr(
        "id div 99999 AS user_id", "'stuck' AS time_stamp", "id"
    )
    numbered_df = with_row_number(
        near_duplicates_df, ["user_id"], ["time_stamp", "id"], "position"
    )
    assert numbered_df.filter("position != id + 1").isEmpty()
    assert get_max_task_share(numbered_df) < 0.3


def test_row_number_scales_to_many_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "10000"})
    df = spark.range(0, 200_000, 1, 2).selectExpr("id % 2 AS user_id", "id")
    numbered_df = with_row_number(df, ["user_id"], ["id"], "position")
    assert numbered_df.filter("position != id div 2 + 1").count() == 0


def test_hash_sample_is_bounded_uniform_and_independent_of_partitioning(spark):
    samples = [
        hash_sample(spark.range(0, 90_000, 1, num_partitions), 300, one_in=8)
        for num_partitions in (1, 7)
    ]
    sampled_ids = values(samples[0], "id")
    assert sampled_ids == values(samples[1], "id")
    assert len(sampled_ids) == 300
    assert all(
        75 < size < 125 for size in Counter(n // 30_000 for n in sampled_ids).values()
    )


def test_overlapping_chunks_contain_full_window_frames(spark):
    chunk_rows = collect_records(
        split_overlapping_chunks(spark.range(1, 30), "id", before=6, after=1, size=4)
    )
    non_context_rows = [row for row in chunk_rows if not row["is_context"]]
    assert [row["id"] for row in non_context_rows] == list(range(1, 30))
    for row in non_context_rows:
        ids_in_chunk = {
            other["id"] for other in chunk_rows if other["chunk"] == row["chunk"]
        }
        assert ids_in_chunk >= set(range(max(row["id"] - 6, 1), min(row["id"] + 2, 30)))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_and_matches_unsalted_join(
    spark, series, configure, how
):
    configure(FORCE_SHUFFLE_CONF)
    df = make_df(spark, SERIES_SCHEMA, series)
    lookup_df = make_df(
        spark, {"group": "string", "label": "bigint"}, [("hot", 1), (None, 2), ("a", 3)]
    )
    joined_df = salted_join(df, lookup_df, ["group"], "step", how, rows_per_salt=20)
    assert_same_rows(joined_df, null_safe_join(df, lookup_df, ["group"], how))
    assert get_max_task_share(joined_df) < 0.3


def test_exact_quantiles_match_numpy(spark, pick):
    samples = {
        "hot": [pick.choice([0.0, pick.gauss(0, 1e6)]) for _ in range(3001)],
        "pair": [1.0, 4.0],
        "single": [-2.5],
    }
    rows = [
        (group, value) for group, sample in samples.items() for value in [*sample, None]
    ]
    fractions = {"least": 0, "low": 0.1, "median": 0.5, "high": 0.9537, "most": 1}
    df = make_df(
        spark, {"group": "string", "value": "double"}, [*rows, ("no values", None)]
    )
    actual = {
        row.pop("group"): row
        for row in collect_records(exact_quantiles(df, ["group"], "value", fractions))
    }
    assert actual.keys() == samples.keys()
    for group, sample in samples.items():
        expected = {
            name: np.quantile(sample, fraction) for name, fraction in fractions.items()
        }
        assert actual[group] == approx({"group_size": len(sample), **expected})


@pytest.mark.parametrize("alpha", [0.1, 0.9])
def test_exponential_smoothing_matches_recurrence_across_chunks(spark, pick, alpha):
    series = [pick.uniform(20, 80) for _ in range(9000)]
    series[1900] = 1e200
    df = make_df(spark, {"n": "bigint", "x": "double"}, enumerate(series, 1))
    expected = series[:1]
    for value in series[1:]:
        expected.append(alpha * value + (1 - alpha) * expected[-1])
    smoothed = values(
        with_exponential_smoothing(df, [], "n", "x", alpha, "s"), "n", "s"
    )
    assert [value for _, value in smoothed] == approx(expected, rel=1e-11)


def test_diff_rows_ignores_rounding_errors_but_detects_nulls(spark):
    schema = {"day": "string", "rate": "double", "count": "bigint"}
    old_rows = [
        (None, 1.0, 1),
        ("noise", 1.0),
        ("moved", 1.0),
        ("lost", 1.0),
        ("more", 1.0, 1),
        ("gone",),
    ]
    new_rows = [
        (None, 1.0, 1),
        ("noise", 1 + 1e-12),
        ("moved", 1 + 1e-8),
        ("lost",),
        ("more", 1.0, 2),
        ("",),
    ]
    diff_df = diff_rows(
        make_df(spark, schema, old_rows), make_df(spark, schema, new_rows), ["day"]
    )
    expected_changed = dict.fromkeys(["moved", "lost", "more"], "changed")
    assert dict(diff_df.collect()) == {
        "": "added",
        "gone": "removed",
        **expected_changed,
    }


def test_connected_components_handles_long_chains_and_hubs(spark, pick):
    chain = pick.sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((999, spoke) for spoke in range(500, 700)),
        (-7, -3),
        (-3, -7),
        (800, 800),
    ]
    components_df = connected_components(
        make_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    hub_component = dict.fromkeys([*range(501, 700), 999], 500)
    expected = dict.fromkeys(range(1, 200), 0) | hub_component | {-3: -7}
    assert values(components_df, "node", "component") == sorted(expected.items())


@pytest.mark.parametrize("small_group", [0, 5, 1000])
def test_partner_counts_match_union_of_groups(spark, pick, small_group):
    groups = [pick.sample(range(150), size) for size in (70, 60, 9, 6, *[2, 3, 5] * 15)]
    groups += groups[1:6]
    neighborhoods = defaultdict(set)
    for group in groups:
        for member in group:
            neighborhoods[member].update(group)
    rows = [
        (group_id, member, len(group))
        for group_id, group in enumerate(groups)
        for member in group
    ]
    memberships_df = make_df(
        spark, dict.fromkeys(["group", "member", "group_size"], "bigint"), rows
    )
    actual = values(count_partners(memberships_df, small_group), "member", "partners")
    assert actual == sorted(
        (member, len(neighborhood) - 1)
        for member, neighborhood in neighborhoods.items()
    )


def test_count_partners_avoids_pair_explosion_for_large_group(spark, monkeypatch):
    staged_dfs, original_stage = [], graphs.stage
    monkeypatch.setattr(
        graphs,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    rows = [
        row
        for member in range(1200)
        for row in ((-1, member, 1200), (member // 3, member, 3))
    ]
    memberships_df = make_df(
        spark, dict.fromkeys(["group", "member", "group_size"], "bigint"), rows
    )
    assert (
        values(count_partners(memberships_df, small_group=2), "partners")
        == [1199] * 1200
    )
    assert max(df.count() for df in staged_dfs) <= 1200


def test_pair_sums_for_single_wide_basket_are_computed_in_tiles():
    basket = pa.record_batch(
        {"items": [list(map(str, range(300)))], "values": [[1.0] * 300]}
    )
    tile_sizes = [
        tile.num_rows for tile in pairs._compute_batch_pair_sums(basket, max_cells=3000)
    ]
    assert max(tile_sizes) <= 3000 and sum(tile_sizes) == 300 * 301 // 2


@pytest.mark.parametrize("max_cells", [7, 30, 10**6])
def test_pair_sums_match_brute_force(spark, pick, max_cells):
    names = ["a", "B", " ", "😀", "\N{FULLWIDTH COMMA}", "long"]
    baskets = [
        {n: pick.randrange(4) for n in pick.sample(names, pick.randrange(6))}
        for _ in range(200)
    ]
    expected = defaultdict(lambda: np.zeros(4))
    for basket in baskets:
        for a, b in combinations_with_replacement(sorted(basket), 2):
            expected[a, b] += (1, basket[a], basket[b], basket[a] * basket[b])
    rows = [(list(basket), list(basket.values())) for basket in baskets]
    result_df = compute_pair_sums(
        make_df(spark, {"items": "array<string>", "values": "array<double>"}, rows),
        max_cells,
    )
    assert values(result_df, *result_df.columns) == sorted(
        (*pair, *sums) for pair, sums in expected.items()
    )


@pytest.mark.parametrize("max_direct_items", [100, 2], ids=["direct", "iterative"])
def test_item_effects_match_dense_ridge_regression(spark, pick, max_direct_items):
    num_groups, num_items, penalty = 25, 5, 0.7
    observations = [
        (g, i, pick.gauss(i, 1))
        for g in range(num_groups)
        for i in pick.sample(range(num_items), g % 4 + 1)
    ]
    design = np.zeros((len(observations), num_groups + num_items))
    for row, (group, item, _) in enumerate(observations):
        design[row, [group, num_groups + item]] = 1
    regularized_gram = design.T @ design + penalty * np.eye(num_groups + num_items)
    expected = np.linalg.solve(
        regularized_gram, design.T @ [value for *_, value in observations]
    )[num_groups:]
    schema = {"group": "bigint", "item": "string", "value": "double"}
    df = make_df(
        spark,
        schema,
        [(group, str(item), value) for group, item, value in observations],
    )
    actual = values(fit_item_effects(df, penalty, max_direct_items), "item", "effect")
    assert [effect for _, effect in actual] == approx(expected, abs=1e-9)


def generate_segment_lengths(total_length: int, min_length: int):
    yield [total_length]
    for first in range(min_length, total_length - min_length + 1):
        for rest in generate_segment_lengths(total_length - first, min_length):
            yield [first, *rest]


def test_segmentation_matches_exhaustive_search(spark, pick):
    def score_segmentation(series: list[float], lengths: list[int]) -> tuple:
        segments = np.split(np.array(series), np.cumsum(lengths)[:-1])
        return (
            round(sum(segment.var() * len(segment) + 0.25 for segment in segments), 9),
            len(lengths),
            lengths,
        )

    all_series = [pick.choices([0.0, 1.0], k=pick.randint(1, 14)) for _ in range(200)]
    df = make_df(
        spark, {"series": "array<double>"}, [(series,) for series in all_series]
    )
    for series, lengths in df.select(
        "series", optimal_segment_lengths("series", 3, 0.25)
    ).collect():
        assert (
            lengths
            == min(
                score_segmentation(series, split)
                for split in generate_segment_lengths(len(series), 3)
            )[2]
        )
