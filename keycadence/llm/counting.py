"""Compute corpus-wide occurrence counts for each document's features, such as shingles.

Nearly all features in a corpus occur only once, so aggregating one row per occurrence and joining
the counts back would shuffle many times the size of the text for little benefit. Instead, documents
are hash-partitioned into blocks, and each block emits its distinct features once, as four-byte keys
packed into binary rows. Global counts are returned only for features that occur more than once. A
feature present in every document therefore costs one entry per block, which avoids hot keys.
"""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from keycadence.llm.arrays import binary_array, run_offsets, unpack_binary

BLOCK_BYTES = 2**22

_ROW_OVERHEAD_BYTES = 16
_MESSAGE_SCHEMA = "block bigint, bucket bigint, keys binary, counts binary"


class Features(Protocol):
    """Hashed features extracted from a block of documents."""

    hashes: np.ndarray

    def result(self, counts: np.ndarray) -> pa.Table:
        """Build the output rows, given the corpus-wide count for each element of `hashes`."""


def _to_bucketed_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with the ID of its aggregation bucket."""
    return ((hashes >> 32) * num_buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _pack_messages(
    block_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack each run of consecutive entries with the same block and bucket into one message."""
    bucket_ids = (keys >> 32).astype(np.int64)
    offsets = run_offsets(block_ids << 32 | bucket_ids)
    return pa.table(
        {
            "block": block_ids[offsets[:-1]],
            "bucket": bucket_ids[offsets[:-1]],
            "keys": binary_array(offsets, keys.astype(np.uint32)),
            "counts": binary_array(
                offsets, np.minimum(counts, 2**32 - 1).astype(np.uint32)
            ),
        }
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block ID, bucketed hash key and count of every entry."""
    offsets, low_bits = unpack_binary(messages["keys"].combine_chunks(), np.uint32)
    _, counts = unpack_binary(messages["counts"].combine_chunks(), np.uint32)
    block_ids, bucket_ids = (
        np.repeat(messages[name].to_numpy(), np.diff(offsets))
        for name in ("block", "bucket")
    )
    return (
        block_ids,
        bucket_ids.astype(np.uint64) << 32 | low_bits,
        counts.astype(np.int64),
    )


def _aggregate_counts(questions: pa.Table) -> pa.Table:
    block_ids, keys, counts = _unpack_messages(questions)
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    counts[order] = np.repeat(
        np.add.reduceat(counts[order], offsets[:-1]), np.diff(offsets)
    )
    is_repeated = counts > 1
    return _pack_messages(
        block_ids[is_repeated], keys[is_repeated], counts[is_repeated]
    )


def _lookup_counts(keys: np.ndarray, global_counts: pa.Table) -> np.ndarray:
    if not global_counts.num_rows:
        return np.ones(len(keys), np.int64)
    _, repeated_keys, counts = _unpack_messages(global_counts.sort_by("bucket"))
    indices = np.minimum(np.searchsorted(repeated_keys, keys), len(repeated_keys) - 1)
    return np.where(repeated_keys[indices] == keys, counts[indices], 1)


def map_with_counts(
    docs_df: DataFrame,
    extract_fn: Callable[[pa.Table], Features],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Extract features per block and return their `Features.result` using corpus-wide counts.

    Each block holds about `block_bytes` of `text`. Counts are never underestimated and are the same
    for every occurrence of a feature. About one in several thousand is overestimated because of
    truncated-hash collisions; callers must produce exact results regardless.
    """
    total_bytes = F.sum(
        zeroifnull(octet_length("text")).cast("bigint") + _ROW_OVERHEAD_BYTES
    )
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil((docs_df.agg(total_bytes).first()[0] or 0) / block_bytes), parallelism
    )

    def count_features(block: pa.Table) -> pa.Table:
        keys = np.sort(_to_bucketed_hashes(extract_fn(block).hashes, num_blocks))
        offsets = run_offsets(keys)
        block_ids = np.full(len(offsets) - 1, block["block"][0].as_py())
        return _pack_messages(block_ids, keys[offsets[:-1]], np.diff(offsets))

    def apply_counts(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        features = extract_fn(block)
        return features.result(
            _lookup_counts(
                _to_bucketed_hashes(features.hashes, num_blocks), global_counts
            )
        )

    blocks_df = docs_df.withColumn(
        "block", pmod(xxhash64(*docs_df.columns), lit(num_blocks))
    )
    partial_counts_df = blocks_df.groupBy("block").applyInArrow(
        count_features, _MESSAGE_SCHEMA
    )
    global_counts_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _aggregate_counts, _MESSAGE_SCHEMA
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(global_counts_df.groupBy("block"))
        .applyInArrow(apply_counts, schema)
    )
