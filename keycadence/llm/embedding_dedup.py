"""Cluster near-duplicate embeddings using one small-world graph index per shard.

Identical vectors are deduplicated first. The remaining vectors of each label are hash-partitioned
into shards of bounded size, whose graphs are built once and staged. Each pair of shards within a
label, including self-pairs, is then processed in a task where one shard queries the other's graph.
Cosine similarity is symmetric, so this covers every vector against every shard. A task returns link
counts and a spanning forest rather than the matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    zeroifnull,
)

from keycadence.llm.arrays import list_array, lengths_to_offsets
from keycadence.llm.execution import fingerprint, staged
from keycadence.llm.small_world import SmallWorld, paired_dot_products
from keycadence.operators.graphs import connected_components
from keycadence.operators.joins import null_safe_join, salted_join

THRESHOLD = 0.98

# Graph search uses single precision, so relax the threshold slightly to allow for rounding error.
_SIMILARITY_TOLERANCE = 1e-4
_NODES_SCHEMA = (
    "space struct<half1: bigint, half2: bigint>, shards bigint, shard bigint, draw bigint, "
    "node bigint, copies bigint, vector array<double>, links array<int>"
)
_LINKED_NODES_SCHEMA = "node bigint, root bigint, n_links bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for building and searching the graph indexes.

    A shard has about `shard_size` vectors, or fewer to stay within `shard_cells` vector elements.
    Each new node gets `degree` links from a beam search of width `build_beam`. Queries start at
    width `beam`. Each task doubles the width until a sample of `audit_size` queries and as many
    indexed vectors reaches the target `recall`, measured against brute force. A beam as wide as
    the shard is an exact scan, so tuning always terminates.
    """

    shard_size: int = 32_768
    shard_cells: int = 2**22
    degree: int = 16
    build_beam: int = 48
    beam: int = 16
    audit_size: int = 128
    recall: float = 0.99


def _to_scaled_vectors(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the scaled vectors, their norms and the float32 unit vectors.

    Vectors are scaled by powers of two so that squaring their elements cannot overflow.
    """
    vectors = (
        nodes["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(nodes.num_rows, -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    return vectors, norms, (vectors / norms[:, None]).astype(np.float32)


def _sort_by_insertion_order(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by([("draw", "ascending"), ("node", "ascending")])


def _build_shard_index(shard: pa.Table, search: SearchConfig) -> pa.Table:
    """Build the graph and add `links`: each node's adjacency lists, from the bottom layer up."""
    shard = _sort_by_insertion_order(shard)
    layers = SmallWorld.build(
        _to_scaled_vectors(shard)[2], search.degree, search.build_beam
    ).layers
    node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
    adjacency = np.vstack(layers)[np.argsort(node_indices, kind="stable")]
    offsets = lengths_to_offsets(np.bincount(node_indices) * adjacency.shape[1])
    return shard.append_column("links", list_array(offsets, adjacency.ravel()))


def _load_graph(
    shard: pa.Table, unit_vectors: np.ndarray, search: SearchConfig
) -> SmallWorld:
    links = shard["links"].combine_chunks()
    adjacency = links.flatten().to_numpy().reshape(-1, 2 * search.degree)
    layer_counts = links.value_lengths().to_numpy() // adjacency.shape[1]
    offsets = lengths_to_offsets(layer_counts)[:-1]
    return SmallWorld(
        unit_vectors,
        [adjacency[offsets[layer_counts > n] + n] for n in range(layer_counts.max())],
    )


def tune_beam_width(
    graph: SmallWorld, queries: np.ndarray, min_similarity: float, search: SearchConfig
) -> int:
    """Double the beam width until overall and mean per-query recall both reach the target."""
    sample = np.vstack(
        [queries[-search.audit_size :], graph.vectors[-search.audit_size :]]
    )
    expected = (sample @ graph.vectors.T >= min_similarity).sum(axis=1)
    sample, expected = sample[expected > 0], expected[expected > 0]
    beam_width = search.beam
    while beam_width < len(graph.vectors):
        batches = graph.within(sample, min_similarity, beam_width)
        retrieved = sum(
            np.bincount(query_idx, minlength=len(sample)) for query_idx, _ in batches
        )
        if (
            min(retrieved.sum() / expected.sum(), (retrieved / expected).mean())
            >= search.recall
        ):
            break
        beam_width *= 2
    return beam_width


def _generate_candidate_pairs(
    graph: SmallWorld,
    queries: np.ndarray,
    min_similarity: float,
    search: SearchConfig,
    is_self_join: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate pairs as arrays of query indices and node indices."""
    beam_width = tune_beam_width(graph, queries, min_similarity, search)
    if beam_width < len(graph.vectors):
        yield from graph.within(
            queries, min_similarity, beam_width, are_nodes=is_self_join
        )
        return
    for start in range(0, len(queries), search.audit_size):
        batch = queries[start : start + search.audit_size]
        query_idx, node_idx = np.nonzero(batch @ graph.vectors.T >= min_similarity)
        yield query_idx + start, node_idx


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair in place, compressing paths so every entry of `roots` points to a root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _link_shard_pair(
    shard_pair: pa.Table, threshold: float, search: SearchConfig
) -> pa.Table:
    """Return the union-find root and linked vector count of each linked node in a shard pair."""
    query_shard, index_shard = (
        _sort_by_insertion_order(
            shard_pair.filter(pc.equal(shard_pair["shard"], shard_pair[side]))
        )
        for side in ("asking", "searched")
    )
    is_self_join = shard_pair["asking"][0] == shard_pair["searched"][0]
    (queries, query_norms, unit_queries), (vectors, norms, unit_vectors) = map(
        _to_scaled_vectors, (query_shard, index_shard)
    )
    nodes = (
        index_shard if is_self_join else pa.concat_tables([index_shard, query_shard])
    )
    copy_counts = nodes["copies"].to_numpy()
    query_offset = nodes.num_rows - query_shard.num_rows
    roots = np.arange(nodes.num_rows)
    n_links = np.zeros(nodes.num_rows, np.int64)

    graph = _load_graph(index_shard, unit_vectors, search)
    for query_idx, node_idx in _generate_candidate_pairs(
        graph, unit_queries, threshold - _SIMILARITY_TOLERANCE, search, is_self_join
    ):
        if is_self_join:
            query_idx, node_idx = (
                query_idx[query_idx > node_idx],
                node_idx[query_idx > node_idx],
            )
        cosines = paired_dot_products(queries, query_idx, vectors, node_idx) / (
            query_norms[query_idx] * norms[node_idx]
        )
        left = query_idx[cosines >= threshold] + query_offset
        right = node_idx[cosines >= threshold]
        np.add.at(n_links, left, copy_counts[right])
        np.add.at(n_links, right, copy_counts[left])
        _union_components(roots, left, right)

    node_ids = nodes["node"].to_numpy()
    return pa.table(
        {"node": node_ids, "root": node_ids[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _find_similarity_links(
    distinct_vectors: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    """Index the distinct vectors and search every shard pair within each label and dimension."""
    shard_capacity = least(
        lit(search.shard_size), search.shard_cells / F.max(size("vector"))
    )
    shard_counts = distinct_vectors.groupBy("space").agg(
        ceil(count("*") / shard_capacity).alias("shards")
    )
    sharded = salted_join(
        distinct_vectors, staged(shard_counts), ["space"], spread_by="node"
    ).select(
        "space",
        "shards",
        pmod("content.half1", "shards").alias("shard"),
        col("content.half2").alias("draw"),
        *("node", "copies", "vector"),
    )

    def build_index(shard: pa.Table) -> pa.Table:
        return _build_shard_index(shard, search)

    def link_shards(shard_pair: pa.Table) -> pa.Table:
        shard_ids = {shard_pair[side][0].as_py() for side in ("asking", "searched")}
        if len(pc.unique(shard_pair["shard"])) < len(shard_ids):
            return pa.table(
                dict.fromkeys(("node", "root", "n_links"), np.empty(0, np.int64))
            )
        return _link_shard_pair(shard_pair, threshold, search)

    index = staged(
        _repartition_and_group(sharded, "space", "shard").applyInArrow(
            build_index, _NODES_SCHEMA
        )
    )
    replicated = index.withColumn(
        "partner", explode(sequence(lit(0), col("shards") - 1))
    )
    shard_pairs = replicated.withColumns(
        {"asking": greatest("shard", "partner"), "searched": least("shard", "partner")}
    )
    return _repartition_and_group(
        shard_pairs, "space", "asking", "searched"
    ).applyInArrow(link_shards, _LINKED_NODES_SCHEMA)


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so Spark does not coalesce small, CPU-heavy partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Two rows are linked if they have the same `label` and the search finds that the cosine
    similarity of their `embedding`, in double precision, is at least `threshold`. Pairs below the
    threshold are never linked, and identical vectors always are. `n_links` counts the other rows
    linked directly, `component_id` is the minimum id in the connected component, and `kept` is true
    if that is the row's own id.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions are never linked. A row with a null id
    has no links, gets a null component and is kept. Duplicate rows are linked to each other, and
    rows with the same id share a component. Other columns are ignored, and empty input produces
    empty output.
    """
    if not -1 <= threshold <= 1 or search.degree < 2:
        raise ValueError("the threshold must be a cosine, and the degree at least 2")
    vector = col("embedding").cast("array<double>")
    is_valid = (
        expr("vec_id IS NOT NULL AND label IS NOT NULL")
        & forall(vector, lambda x: F.abs(x) < float("inf"))
        & exists(vector, lambda x: x != 0)
    )
    fingerprinted = embeddings.select(
        col("vec_id").cast("bigint"),
        vector.alias("vector"),
        fingerprint("label", size(vector)).alias("space"),
        when(is_valid, fingerprint("label", vector)).alias("content"),
    )
    valid_rows = fingerprinted.filter("content IS NOT NULL")
    distinct_vectors = staged(
        valid_rows.groupBy("content", "space", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    linked_nodes = staged(_find_similarity_links(distinct_vectors, threshold, search))

    node_link_counts = linked_nodes.groupBy("node").agg(
        F.sum("n_links").alias("n_links")
    )
    vector_link_counts = distinct_vectors.join(node_link_counts, "node", "left").select(
        "content",
        "first_id",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    members = staged(
        null_safe_join(
            valid_rows.select("vec_id", "content"),
            vector_link_counts,
            ["content"],
            "inner",
        )
    )
    id_lookup = distinct_vectors.select("node", "first_id")
    forest = null_safe_join(
        linked_nodes.join(id_lookup, "node"),
        id_lookup.toDF("root", "root_id"),
        ["root"],
        "inner",
    )
    edges = forest.select("first_id", "root_id").union(
        members.select("vec_id", "first_id")
    )
    components = connected_components(edges).toDF("vec_id", "component_id")

    invalid_rows = fingerprinted.filter("content IS NULL").select("vec_id", lit(0))
    all_rows = members.select("vec_id", "n_links").union(invalid_rows)
    result = null_safe_join(all_rows, components, ["vec_id"])
    result = result.withColumn("component_id", coalesce("component_id", "vec_id"))
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
