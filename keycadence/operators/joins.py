"""Null-safe equi-joins, with variants for skewed keys and wide rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

ROWS_PER_SALT = 250_000
MAX_SALTED_KEYS = 10_000
SLOTS_PER_TASK = 256
MAX_BROADCAST_ROWS = 1_000_000
MAX_BLOOM_FILTER_WORDS = 2**22


class JoinPartitioning(NamedTuple):
    """Partitioning of a join into `tasks` partitions by the expressions in `by`.

    `by` must be determined by the join keys. `table_rows`, if known, is an upper bound on the row
    count of the lookup table.
    """

    tasks: int
    by: Sequence[Column | str]
    table_rows: int = 0


def null_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the key columns of `df`.

    Both sides are shuffled on the join's own key expressions rather than reusing the partitioning
    of an upstream aggregate, so adaptive query execution (AQE) can split skewed keys.
    """
    aliases = {name: f"_matched_{name}" for name in on}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    if where is not None:
        condition &= where
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def only(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` that match `keys` on all of its columns (null-safe semi join).

    Apply this after an aggregation. Spark pushes the join below the aggregate if `keys` is small
    enough to broadcast, and otherwise shuffles the aggregated rows instead of the raw ones.
    """
    return null_safe_join(df, keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` with no null-safe match in `keys`, joining on all of its columns."""
    return null_safe_join(df, keys, keys.columns, "left_anti")


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def _with_bloom_filter_match(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add `_may_match`, which is true for all rows that match `keys` and a few false positives.

    The Bloom filter is stored as a broadcast table of at most `MAX_BLOOM_FILTER_WORDS` words.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(key_hash, lit(MAX_BLOOM_FILTER_WORDS)).alias("_word")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    )
    bit_1, bit_2, bit_3 = (
        call_function("shiftleft", expr("1L"), position) for position in bit_positions
    )
    bitmask = bit_1.bitwiseOR(bit_2).bitwiseOR(bit_3)
    cast_keys = keys.select(*(col(name).cast(df.schema[name].dataType) for name in on))
    bloom_filter = cast_keys.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.select(*df.columns, may_match.alias("_may_match"))


def bloom_inner_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Null-safe inner join of wide rows to a staged table, Bloom-filtered to reduce the shuffle."""
    if _fits_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), on, "inner")
    candidates = (
        _with_bloom_filter_match(df, lookup_df, on)
        .filter("_may_match")
        .drop("_may_match")
    )
    # The hint prevents Spark from broadcasting the wide rows, which may look small on disk.
    return null_safe_join(candidates, lookup_df.hint("shuffle_hash"), on, "inner")


def bloom_anti_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Null-safe anti join for inputs with few matches.

    Rows ruled out by the Bloom filter bypass the shuffle, including those with hot keys.
    """
    if _fits_broadcast(keys):
        return null_safe_join(df, broadcast(keys), on, "left_anti", where)
    flagged = _with_bloom_filter_match(df, keys, on)
    unmatched_candidates = null_safe_join(
        flagged.filter("_may_match"), keys, on, "left_anti", where
    )
    return (
        flagged.filter("NOT _may_match").union(unmatched_candidates).drop("_may_match")
    )


def _repartition_by_task(
    salted_df: DataFrame, placement: JoinPartitioning, name: str
) -> DataFrame:
    """Repartition by `placement.by` and the salt, adding the partition ID as the column `name`."""
    partition_id = pmod(xxhash64(*placement.by, "_salt"), lit(placement.tasks)).cast(
        "int"
    )
    return salted_df.withColumn(name, partition_id).repartitionById(
        placement.tasks, col(name)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    placement: JoinPartitioning | None = None,
) -> DataFrame:
    """Null-safe inner or left join that salts hot keys to spread their rows across tasks.

    Skew is detected from row counts, because AQE only considers shuffle bytes and duplicate rows
    compress to almost nothing. Hot keys get one salt per `rows_per_salt` rows, assigned by hashing
    the column `spread_by`, and only their `lookup_df` rows are replicated. The broadcast list of
    hot keys is capped at `MAX_SALTED_KEYS`; any key beyond the cap holds less than
    1 / `MAX_SALTED_KEYS` of the rows and is joined unsalted. `df` is read twice, so pass a scan or
    a staged DataFrame. Salting is skipped if `lookup_df` is small enough to broadcast.

    With `placement`, a shuffled hash join is used: each task holds only its partition of
    `lookup_df` and streams `df` without sorting. `placement.by` must have the same types on both
    sides. Keys are then counted and salted by hash slot, with `SLOTS_PER_TASK` slots per task, so
    that aggregation state does not grow with key cardinality. The lookup table is not broadcast if
    `placement.table_rows` exceeds `MAX_BROADCAST_ROWS`, however well its files compress.
    """
    exceeds_row_limit = (
        placement is not None and placement.table_rows > MAX_BROADCAST_ROWS
    )
    if _fits_broadcast(lookup_df) and not exceeds_row_limit:
        return null_safe_join(df, broadcast(lookup_df), on, how)
    skew_cols = on
    if placement:
        key_hash = xxhash64(
            *(col(name).try_cast(df.schema[name].dataType) for name in on)
        )
        slot = pmod(key_hash, lit(placement.tasks * SLOTS_PER_TASK))
        df, lookup_df = df.withColumn("_slot", slot), lookup_df.withColumn(
            "_slot", slot
        )
        skew_cols = ["_slot"]
    hot_keys = broadcast(
        df.groupBy(*skew_cols)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *skew_cols)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    left = null_safe_join(df, hot_keys, skew_cols).withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    right = null_safe_join(lookup_df, hot_keys, skew_cols).withColumn(
        "_salt", exploded_salts
    )
    left = left.drop("_salts", "_slot")
    right = right.drop("_salts", "_slot")
    same_partition = None
    if placement:
        left = _repartition_by_task(left, placement, "_task")
        right = _repartition_by_task(right, placement, "_table_task").hint(
            "shuffle_hash"
        )
        same_partition = col("_task") == col("_table_task")
    return null_safe_join(left, right, [*on, "_salt"], how, same_partition).drop(
        "_salt", "_task", "_table_task"
    )
