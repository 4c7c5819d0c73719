"""Exact near-duplicate clustering by Jaccard similarity of word shingles, via a grouped prefix join.

See Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012). With shingles sorted by
ascending document frequency, two similar documents share a shingle within their prefixes. Documents
with the same prefix and size form a group. Group pairs are filtered, then expanded to member pairs
and verified.

A cluster only needs enough links to be connected, so the join runs in two passes. The first
compares each group with one representative per prefix shingle, which connects a large cluster of
near duplicates in linear work. The second checks every remaining pair that would merge two
clusters, which makes the result exact. Between two large clusters, each member is first compared
with the union of the other cluster's shingles.
"""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    posexplode,
    size,
    struct,
    when,
)

from keycadence.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from keycadence.llm.counting import map_with_counts
from keycadence.llm.execution import fingerprint, staged
from keycadence.llm.words import TokenizedTexts
from keycadence.operators.graphs import connected_components
from keycadence.operators.joins import null_safe_join, only, salted_join
from keycadence.operators.ordered import first_row_per_group

SHINGLE_WORDS = 5
THRESHOLD = 0.75

_POSTINGS_PER_SALT = 4096
_LARGE_CLUSTER_THRESHOLD = 64
_GROUP_COMPONENT_KEYS = ["group", "component"]
_SHINGLE_SETS_SCHEMA = "doc_id bigint, size bigint, shared array<bigint>, prefix_length bigint, weight double"


class _ShingleSets:
    """The distinct shingle hashes of each document in a block."""

    def __init__(self, block: pa.Table, shingle_words: int, threshold: Fraction):
        self.doc_ids = block["doc_id"]
        self.threshold = threshold
        tokens = TokenizedTexts(pc.ascii_lower(block["text"].combine_chunks()))
        shingle_counts = np.maximum(
            tokens.counts - shingle_words + 1, tokens.counts > 0
        )
        doc_indices = lengths_to_row_indices(shingle_counts)
        shingle_lengths = np.minimum(tokens.counts, shingle_words)[doc_indices]
        hashes = tokens.phrase_hashes(
            concat_ranges(tokens.offsets[:-1], shingle_counts), shingle_lengths
        )
        for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        self.hashes = hashes[is_first]
        self.owners = doc_indices[is_first]

    def result(self, counts: np.ndarray) -> pa.Table:
        """Return each set's size and, if it shares enough to link, its shared shingles, rarest first.

        Shingles unique to a document would sort first in its prefix. They can never match, so they
        are dropped and the prefix is shortened accordingly. `weight` is high for a typical member
        of a large near-duplicate cluster, and low for one with rare edits.
        """
        num_docs = len(self.doc_ids)
        sizes = np.bincount(self.owners, minlength=num_docs)
        shared_counts = np.bincount(self.owners[counts > 1], minlength=num_docs)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        shared_counts[shared_counts < min_overlap] = 0
        shared_indices = np.flatnonzero((counts > 1) & (shared_counts > 0)[self.owners])
        doc_indices = self.owners[shared_indices]
        counts = counts[shared_indices]
        frequency_order = shared_indices[
            np.argsort(doc_indices << 32 | counts, kind="stable")
        ]
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "size": sizes,
                "shared": list_array(
                    lengths_to_offsets(shared_counts),
                    self.hashes[frequency_order].view(np.int64),
                ),
                "prefix_length": np.where(
                    shared_counts > 0, shared_counts - min_overlap + 1, 0
                ),
                "weight": np.bincount(doc_indices, np.log2(counts), num_docs)
                / np.maximum(sizes, 1),
            }
        )


def _meets_threshold(
    threshold: Fraction, overlap: Column, other_size_col: str = "other_size"
) -> Column:
    """Check the Jaccard threshold from `size`, `other_size_col` and `overlap`, in exact integers."""
    union_size = col("size") + col(other_size_col) - overlap
    return (
        overlap.cast("bigint") * threshold.denominator
        >= union_size * threshold.numerator
    )


def _alias_as_other(
    df: DataFrame, *columns: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    return df.select(*keep, *(col(name).alias(f"other_{name}") for name in columns))


def _swap_pair_sides(df: DataFrame) -> DataFrame:
    """Toggle the `other_` prefix on every column except `shingle`, which both sides share."""
    swapped = df.toDF(
        *(f"other_{name}".removeprefix("other_other_") for name in df.columns)
    )
    return swapped.withColumnRenamed("other_shingle", "shingle")


def _build_shingle_sets(
    documents: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    return staged(
        map_with_counts(
            texts,
            lambda block: _ShingleSets(block, shingle_words, threshold),
            _SHINGLE_SETS_SCHEMA,
        )
    )


def _collapse_exact_duplicates(shingle_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one member, with its group, per distinct linkable set, and links to its duplicates."""
    unique_shingle_marker = when(col("size") > size("shared"), col("doc_id"))
    linkable = shingle_sets.filter("prefix_length > 0 AND doc_id IS NOT NULL")
    linkable = linkable.withColumn(
        "content", fingerprint("size", "shared", unique_shingle_marker)
    )
    members = staged(
        first_row_per_group(linkable, ["content"], ["doc_id"])
        .withColumns(
            {"prefix": F.slice("shared", 1, "prefix_length"), "room": size("shared")}
        )
        .withColumn("group", fingerprint("size", "prefix"))
    )
    canonical_ids = _alias_as_other(members, "doc_id", keep=("content",))
    duplicate_links = null_safe_join(
        linkable.select("content", "doc_id"), canonical_ids, ["content"], "inner"
    )
    return members, duplicate_links.select("doc_id", "other_doc_id")


def _group_by_prefix(members: DataFrame) -> DataFrame:
    """Return one row per distinct prefix and size, represented by its highest-weight member."""
    summaries = members.select("group", "size", "room", "prefix", "weight", "doc_id")
    return staged(
        first_row_per_group(summaries, ["group"], [desc("weight"), desc("doc_id")])
    )


def _build_prefix_postings(groups: DataFrame) -> DataFrame:
    """Explode each prefix into one posting per shingle.

    `room` is an upper bound on the overlap of a pair that shares no earlier shingle.
    """
    exploded = groups.select("*", posexplode("prefix").alias("position", "shingle"))
    return exploded.withColumn("room", expr("room - position")).drop(
        "prefix", "position"
    )


def _join_postings(
    postings: DataFrame, other_postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join postings on their common columns, salting hot keys, and apply the positional filter."""
    join_keys = [name for name in other_postings.columns if name in postings.columns]
    joined = salted_join(
        postings, other_postings, join_keys, "group", rows_per_salt=_POSTINGS_PER_SALT
    )
    return joined.filter(_meets_threshold(threshold, least("room", "other_room")))


def _pair_with_representatives(
    members: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each member with its group's representative and the top-weighted one per prefix shingle."""
    postings = _build_prefix_postings(groups)
    ranking_struct = struct("weight", "doc_id", "size", "room")
    representatives = (
        postings.groupBy("shingle")
        .agg(F.max(ranking_struct).alias("leader"), count("*").alias("groups"))
        .filter("groups > 1")
        .select("shingle", "leader.*")
    )
    representatives = _alias_as_other(
        representatives, "doc_id", "size", "room", keep=("shingle",)
    )
    group_pairs = (
        null_safe_join(postings, representatives, ["shingle"], "inner")
        .filter(_meets_threshold(threshold, least("room", "other_room")))
        .select("group", "other_doc_id")
        .union(groups.select("group", "doc_id"))
        .distinct()
    )
    pairs = null_safe_join(
        members.select("group", "doc_id"), group_pairs, ["group"], "inner"
    )
    return pairs.filter("doc_id != other_doc_id").drop("group")


def _find_cross_cluster_postings(
    labels: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return postings that may link to another cluster, with each shingle's `commonest` cluster."""
    member_counts = labels.groupBy(*_GROUP_COMPONENT_KEYS).agg(
        count("*").alias("members")
    )
    postings = _build_prefix_postings(
        null_safe_join(
            member_counts, groups.drop("doc_id", "weight"), ["group"], "inner"
        )
    )
    multi_cluster_shingles = (
        postings.groupBy("shingle", "component")
        .agg(F.sum("members").alias("members"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max(struct("members", "component"))["component"].alias("commonest"),
            F.min("size").alias("least_size"),
            count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    return staged(
        null_safe_join(postings, multi_cluster_shingles, ["shingle"], "inner")
        .filter(_meets_threshold(threshold, col("room"), "least_size"))
        .drop("least_size", "classes")
    )


def _expand_to_member_pairs(group_pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Expand candidate group pairs into pairs of their members in `labels`."""
    pairs = group_pairs.select(
        *_GROUP_COMPONENT_KEYS, "other_group", "other_component"
    ).distinct()
    for side in (labels, _swap_pair_sides(labels)):
        pairs = null_safe_join(
            side, pairs, side.drop("doc_id", "other_doc_id").columns, "inner"
        )
    return pairs.drop("group", "other_group")


def _find_large_cluster_pairs(
    postings: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs across large clusters where each member overlaps enough with the other cluster.

    A member's overlap with any document of another cluster is bounded by its overlap with the union
    of that cluster's shingles. Checking this bound takes one pass over the member's shingles per
    other cluster, and leaves only the members that could connect the two.
    """
    min_sizes = postings.groupBy("shingle", "component").agg(
        F.min("size").alias("size")
    )
    cross_postings = null_safe_join(
        postings, _swap_pair_sides(min_sizes), ["shingle"], "inner"
    )
    cross_postings = cross_postings.filter("component != other_component")
    pair_keys = [*_GROUP_COMPONENT_KEYS, "other_component"]
    group_cluster_pairs = staged(
        cross_postings.groupBy(*pair_keys).agg(F.min("other_size").alias("other_size"))
    )

    shingles = null_safe_join(
        shingle_sets, group_cluster_pairs, _GROUP_COMPONENT_KEYS, "inner"
    ).withColumn("shingle", explode("shared"))
    cluster_shingles = staged(
        _swap_pair_sides(shingles.select("component", "shingle").distinct())
    )
    candidate_members = staged(
        only(shingles, cluster_shingles)
        .groupBy("doc_id", "size", *group_cluster_pairs.columns)
        .count()
        .filter(_meets_threshold(threshold, col("count")))
        .select("doc_id", *pair_keys)
    )
    cross_postings = cross_postings.select("shingle", "size", "room", *pair_keys)
    candidate_postings = staged(only(cross_postings, candidate_members.drop("doc_id")))
    group_pairs = _join_postings(
        candidate_postings.filter("component < other_component"),
        _swap_pair_sides(candidate_postings),
        threshold,
    )
    return _expand_to_member_pairs(group_pairs, candidate_members)


def _find_cross_cluster_pairs(
    labels: DataFrame, members: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs of members that are in different clusters and pass all filters.

    For each shingle, the large clusters are its most common cluster and any other with more than
    `_LARGE_CLUSTER_THRESHOLD` members. Only groups outside those clusters probe for candidates
    individually, so no pair within a large cluster is ever generated.
    """
    postings = _find_cross_cluster_postings(labels, groups, threshold)
    other_large_clusters = staged(
        postings.filter("component != commonest")
        .groupBy("shingle", "component")
        .agg((F.sum("members") > _LARGE_CLUSTER_THRESHOLD).alias("is_rival"))
        .filter("is_rival")
    )
    in_large_cluster = expr("component = commonest OR is_rival IS NOT NULL")
    postings = null_safe_join(postings, other_large_clusters, ["shingle", "component"])
    small_cluster_postings = _swap_pair_sides(
        postings.filter(~in_large_cluster).select(
            "shingle", "size", "room", *_GROUP_COMPONENT_KEYS
        )
    )
    group_pairs = _join_postings(postings, small_cluster_postings, threshold)
    pairs = _expand_to_member_pairs(
        group_pairs.filter(in_large_cluster | expr("component < other_component")),
        labels,
    )
    if other_large_clusters.isEmpty():
        return pairs
    large_cluster_postings = only(
        postings.filter(in_large_cluster), other_large_clusters.select("shingle")
    )
    shingle_sets = null_safe_join(
        members.select("doc_id", "group", "size", "shared"), labels, ["doc_id", "group"]
    )
    return pairs.unionByName(
        _find_large_cluster_pairs(large_cluster_postings, shingle_sets, threshold)
    )


def _verified(pairs: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """Filter candidate pairs to those that meet the Jaccard threshold.

    Representatives are joined last, when their skew is visible in the partition sizes in bytes.
    """
    shingle_sets = members.select("doc_id", "size", "shared")
    pairs = null_safe_join(pairs, shingle_sets, ["doc_id"], "inner")
    pairs = null_safe_join(
        pairs,
        _alias_as_other(shingle_sets, *shingle_sets.columns),
        ["other_doc_id"],
        "inner",
    )
    overlap = size(array_intersect("shared", "other_shared"))
    return pairs.withColumn("overlap", overlap).filter(
        _meets_threshold(threshold, col("overlap"))
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace `component` with the component it was merged into, if any."""
    joined = null_safe_join(df, components.toDF("component", "merged"), ["component"])
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the cluster's minimum id) per input row.

    Words are split on ASCII whitespace, with A-Z lowercased. Each text becomes the set of its
    shingles of `shingle_words` words, or a single shingle if it is shorter. Two texts are linked if
    their Jaccard similarity is greater than or equal to `threshold`, and clusters are the connected
    components of those links. Shingles are compared by 64-bit hashes.

    A text that is null or has no words has no links. Neither does a row with a null id, which gets
    a null component. Rows with the same id are treated as one document, which can link through any
    of their texts. Other columns are ignored, texts are never truncated, and empty input produces
    empty output.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = _build_shingle_sets(documents, shingle_words, exact_threshold)
    members, duplicate_links = _collapse_exact_duplicates(shingle_sets)
    groups = _group_by_prefix(members)

    links = _verified(
        _pair_with_representatives(members, groups, exact_threshold),
        members,
        exact_threshold,
    )
    initial_clusters = connected_components(
        links.select("doc_id", "other_doc_id").union(duplicate_links)
    )

    default_component = col("doc_id").alias("component")
    labels = staged(
        _relabel_components(
            members.select("doc_id", "group", default_component), initial_clusters
        )
    )
    links = _verified(
        _find_cross_cluster_pairs(labels, members, groups, exact_threshold),
        members,
        exact_threshold,
    )
    merged_clusters = connected_components(links.select("component", "other_component"))

    result = _relabel_components(
        _relabel_components(
            shingle_sets.select("doc_id", "size", default_component), initial_clusters
        ),
        merged_clusters,
    )
    return result.toDF("doc_id", "n_shingles", "component_id")


class NearDuplicateLinks(NamedTuple):
    """Links between near-duplicate documents.

    `pairs` holds pairs of canonical documents with their `similarity`, and `copies` maps each exact
    duplicate to its canonical document.
    """

    pairs: DataFrame
    copies: DataFrame


def find_near_duplicate_links(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> NearDuplicateLinks:
    """Return all links underlying `cluster_near_duplicates`, with `doc_id` > `other_doc_id`.

    Documents with identical shingle sets are represented by a canonical document, the one with the
    minimum id. The number of pairs grows quadratically with cluster size, so prefer
    `cluster_near_duplicates` when cluster assignments are enough.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    members, duplicate_links = _collapse_exact_duplicates(
        _build_shingle_sets(documents, shingle_words, exact_threshold)
    )
    postings = _build_prefix_postings(_group_by_prefix(members))
    other_postings = _alias_as_other(
        postings, "group", "size", "room", keep=("shingle",)
    )
    group_pairs = (
        _join_postings(postings, other_postings, exact_threshold)
        .select("group", "other_group")
        .distinct()
    )
    member_ids = members.select("group", "doc_id")
    pairs = null_safe_join(member_ids, group_pairs, ["group"], "inner")
    pairs = null_safe_join(
        pairs,
        _alias_as_other(member_ids, *member_ids.columns),
        ["other_group"],
        "inner",
    )
    links = _verified(pairs.filter("doc_id > other_doc_id"), members, exact_threshold)
    similarity_expr = "overlap / (size + other_size - overlap) AS similarity"
    return NearDuplicateLinks(
        links.selectExpr("doc_id", "other_doc_id", similarity_expr).distinct(),
        duplicate_links.filter("doc_id > other_doc_id").distinct(),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the minimum-id row of each cluster from `cluster_near_duplicates`, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    clusters = cluster_near_duplicates(documents, shingle_words, threshold)
    duplicate_ids = clusters.filter("doc_id != component_id").select("doc_id")
    packed = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), struct("*").alias("document")
    )
    canonical_rows = packed.join(duplicate_ids, "doc_id", "left_anti")
    deduplicated = first_row_per_group(
        canonical_rows, ["doc_id"], [asc_nulls_last("document.text")]
    )
    return deduplicated.select("document.*").union(documents.filter("doc_id IS NULL"))
