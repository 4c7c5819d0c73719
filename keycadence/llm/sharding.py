"""Assign rows to shards using jump consistent hashing.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). The assignment
depends only on the key and the shard count, with no hash ring or lookup table. Growing from n to m
shards moves a fraction 1 - n / m of the keys, all of them to new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64
from pyspark.sql.types import IntegralType

from keycadence.llm.execution import staged
from keycadence.operators.ordered import with_row_number

# Multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757


def _jump_consistent_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id, advancing all keys until their next jump is out of range."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    states = keys.view(np.uint64)
    while len(active):
        states = states * _LCG_MULTIPLIER + 1
        targets = (shard_ids[active] + 1) * (2.0**31 / ((states >> 33) + 1))
        in_range = targets < num_shards
        active = active[in_range]
        states = states[in_range]
        shard_ids[active] = targets[in_range]
    return shard_ids


def compute_shard_id(df: DataFrame, key: str, num_shards: int) -> Column:
    """Return the zero-based shard id for each row's key.

    Integer keys are used directly, so results match other implementations of the algorithm. Keys
    of any other type are hashed first. Null is a valid key.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @arrow_udf("int")
    def jump_hash(keys: pa.Array) -> pa.Array:
        return pa.array(_jump_consistent_hash(keys.fill_null(0).to_numpy(), num_shards))

    is_integer = isinstance(df.select(key).schema[0].dataType, IntegralType)
    return jump_hash(col(key).cast("bigint") if is_integer else xxhash64(key))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot`, a gapless zero-based index within the shard in key order.

    Each shard is numbered in multiple blocks, so it may be of any size. The rows are staged and
    shuffled, so drop unneeded wide columns first. Null keys sort first in their shard, and rows
    with equal keys get consecutive slots in arbitrary order. Existing `shard` or `slot` columns
    are replaced; all other columns pass through unchanged. Empty input gives empty output.
    """
    payload = df.withColumns(
        {"shard": compute_shard_id(df, key, num_shards), "slot": lit(0)}
    )
    sharded = staged(
        payload.select("shard", col(key).alias("key"), struct("*").alias("row"))
    )
    numbered = with_row_number(sharded, ["shard"], ["key"], "position")
    row = col("row").withField("slot", col("position") - 1)
    return numbered.select(row.alias("row")).select("row.*")


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their old `shard` and new `grown_shard`."""
    shard_counts = {"shard": num_shards, "grown_shard": new_num_shards}
    sharded = df.withColumns(
        {name: compute_shard_id(df, key, count) for name, count in shard_counts.items()}
    )
    return sharded.filter("shard != grown_shard")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by `shard`, with each partition's files sorted by key.

    Multiple tasks can write each shard. An existing `shard` column is replaced, and empty shards
    have no `shard=N` directory. Fails if `path` exists.
    """
    sharded = df.withColumn("shard", compute_shard_id(df, key, num_shards))
    ordered = sharded.repartitionByRange("shard", key).sortWithinPartitions(
        "shard", key
    )
    ordered.write.partitionBy("shard").parquet(path)
