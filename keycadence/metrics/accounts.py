"""Detect accounts that are linked by lessons copied from one to another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct

from keycadence.functions.stamps import parse_timestamp, is_valid_timestamp
from keycadence.operators.graphs import connected_components, count_partners
from keycadence.operators.joins import null_safe_join
from keycadence.workspace import stage


def find_linked_accounts(lessons: DataFrame) -> DataFrame:
    """Return each user's group of linked accounts and their number of direct links.

    Two accounts are linked if both have a lesson with the same timestamp, length and duration.
    Each account sharing a lesson is connected only to the smallest `user_id` that shares it, so a
    widely shared lesson adds just one edge per account.
    """
    valid_df = lessons.filter(
        is_valid_timestamp() & (col("length") > 0) & isnotnull("time_ms")
    )
    fingerprint = struct(parse_timestamp().alias("instant"), "length", "time_ms")
    lesson_users = valid_df.select(
        fingerprint.alias("group"), col("user_id").alias("member")
    ).distinct()
    shared_lessons = (
        lesson_users.groupBy("group")
        .agg(count("member").alias("group_size"), F.min("member").alias("least"))
        .filter("group_size > 1")
    )
    memberships = stage(
        null_safe_join(lesson_users, shared_lessons, ["group"], "inner")
    )

    components = connected_components(memberships.select("member", "least"))
    sizes = (
        components.groupBy("component")
        .agg(count("*") + 1)
        .toDF("group_id", "group_size")
    )
    link_counts = count_partners(memberships).toDF("user_id", "direct_links")
    users = (
        lessons.select("user_id")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .join(link_counts, "user_id", "left")
        .withColumn("group_id", coalesce("component", "user_id"))
    )
    groups = null_safe_join(users, sizes, ["group_id"]).fillna(
        {"group_size": 1, "direct_links": 0}
    )
    return groups.select("user_id", "group_id", "group_size", "direct_links")
