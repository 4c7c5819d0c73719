"""Hash sharding helpers, so that operations on a few users only scan the relevant partitions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from keycadence.schemas import TYPIST_KEY

SHARD_BYTES_SETTING = "spark.keycadence.shardBytes"
SHARD_BYTES = 2**24
MAX_SHARDS = 2**16


def shard_count_for_size(spark: SparkSession, size_bytes: int) -> int:
    """Return the shard count for `size_bytes` of Parquet, as a power of two so it rarely changes."""
    required_shards = math.ceil(
        size_bytes / int(spark.conf.get(SHARD_BYTES_SETTING, str(SHARD_BYTES)))
    )
    return min(1 << max(required_shards - 1, 0).bit_length(), MAX_SHARDS)


def shard_id(num_shards: int, shard_by: Sequence[str] = TYPIST_KEY) -> Column:
    """Return each row's zero-based shard ID, which is independent of the user ID's integer type."""
    key_cols = (
        col(name).cast("bigint") if name in TYPIST_KEY else name for name in shard_by
    )
    return pmod(xxhash64(*key_cols), lit(num_shards)).cast("int")


def get_shards_for_keys(
    keys_df: DataFrame, num_shards: int, shard_by: Sequence[str] = TYPIST_KEY
) -> set[int]:
    """Return the shard IDs that may contain the given keys. Collects at most `num_shards` values."""
    if num_shards == 1:
        return {0}
    return {
        row[0]
        for row in keys_df.select(shard_id(num_shards, shard_by)).distinct().collect()
    }
