"""Connected components, and neighbor counts for graphs defined by overlapping groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from keycadence.operators.joins import null_safe_join
from keycadence.workspace import stage

MAX_SMALL_GROUP_SIZE = 32


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = null_safe_join(edges, grandparents, ["parent"])
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all of its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = null_safe_join(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return node_stats.filter("is_child = 1 AND edges > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-root `node` of a two-column edge list with its `component` (minimum node).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never increases, and a chain of n nodes takes
    about log n iterations.
    """
    endpoint_cols = edges.columns
    oriented = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = stage(oriented.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def count_partners(
    memberships: DataFrame, small_group: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Count the distinct `partners` that share at least one group with each `member`.

    `memberships` has distinct rows of `group`, `member` and `group_size`, and is read several
    times. Member pairs are enumerated only for groups of at most `small_group` members. Members
    with the same set of large groups share a hash signature (`kind`). A signature's largest group
    (`home`) is counted from its size alone; signatures are paired only within the remaining groups.
    """
    member_lists = (
        memberships.filter(col("group_size") <= small_group)
        .groupBy("group")
        .agg(sort_array(collect_list("member")).alias("circle"))
        .select("circle")
        .distinct()
    )
    small_group_pairs = (
        member_lists.select(explode("circle").alias("member"), "circle")
        .select("member", explode("circle").alias("partner"))
        .filter("member != partner")
        .distinct()
    )
    large_memberships = memberships.filter(col("group_size") > small_group)
    if large_memberships.isEmpty():
        return small_group_pairs.groupBy("member").agg(count("*").alias("partners"))

    signature = struct(
        *(bit_xor(xxhash64(lit(seed), "group")).alias(f"h{seed}") for seed in (1, 2))
    )
    largest_group = F.max(struct("group_size", "group")).alias("home")
    signatures = stage(
        large_memberships.groupBy("member").agg(signature.alias("kind"), largest_group)
    )
    signature_counts = stage(
        null_safe_join(large_memberships, signatures, ["member"])
        .groupBy("group", "kind", "home")
        .count()
    )
    candidates = signature_counts.select(
        "group", col("kind").alias("partner_kind"), "count"
    )

    def exclude_largest_group(pairs: DataFrame) -> DataFrame:
        with_largest_group = pairs.withColumn("group", col("home.group"))
        return null_safe_join(
            with_largest_group,
            candidates.drop("count"),
            ["group", "partner_kind"],
            "left_anti",
        )

    secondary_groups = signature_counts.filter("group != home.group").drop("count")
    signature_pairs = (
        null_safe_join(secondary_groups, candidates, ["group"]).drop("group").distinct()
    )
    secondary_pairs = stage(
        exclude_largest_group(signature_pairs).select("kind", "partner_kind", "count")
    )
    secondary_counts = secondary_pairs.groupBy("kind").agg(
        F.sum("count").alias("abroad")
    )
    partner_count = col("home.group_size") - 1 + zeroifnull("abroad")
    large_group_counts = null_safe_join(signatures, secondary_counts, ["kind"]).select(
        "member", partner_count.alias("partners")
    )

    with_signatures = null_safe_join(small_group_pairs, signatures, ["member"])
    partner_signatures = signatures.drop("home").toDF("partner", "partner_kind")
    with_signatures = exclude_largest_group(
        null_safe_join(with_signatures, partner_signatures, ["partner"])
    )
    uncounted_pairs = null_safe_join(
        with_signatures, secondary_pairs, ["kind", "partner_kind"], "left_anti"
    )
    partial_counts = large_group_counts.union(uncounted_pairs.select("member", lit(1)))
    return partial_counts.groupBy("member").agg(F.sum("partners").alias("partners"))
