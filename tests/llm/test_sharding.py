"""Test jump consistent hashing against the published algorithm and its guarantees."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from keycadence.llm import queries
from keycadence.llm.sharding import (
    assign_shards,
    find_reassigned_rows,
    compute_shard_id,
    write_shards,
)
from tests.llm.corpus import documents
from tests.support import collect_records, values


def jump_consistent_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_query_shards_every_document_by_id(spark, corpus_folder, texts_by_id):
    records = collect_records(queries.jump_shards(spark, corpus_folder))
    shard_sizes = Counter()
    assert len(records) == len(texts_by_id)
    for row in sorted(records, key=lambda row: row["doc_id"]):
        doc_id = row["doc_id"]
        text = texts_by_id[row["doc_id"]].encode()
        shard = jump_consistent_hash(doc_id, 16)
        expected = (
            doc_id,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            shard,
            shard_sizes[shard],
        )
        assert tuple(row.values()) == (*expected, jump_consistent_hash(doc_id, 17))
        shard_sizes[shard] += 1


@pytest.mark.parametrize("shards", [1, 1000, 2**31 - 1])
def test_boundary_keys_and_shard_counts(spark, shards):
    keys = [-(2**63), -1, 0, 1, 2**63 - 1]
    input_df = documents(spark, [(key,) for key in keys])
    sharded_df = input_df.select(
        "doc_id", compute_shard_id(input_df, "doc_id", shards).alias("shard")
    )
    assert values(sharded_df, "doc_id", "shard") == [
        (key, jump_consistent_hash(key, shards)) for key in keys
    ]


def test_adding_shards_moves_minimal_rows_and_only_to_new_shards(spark):
    input_df = spark.range(40_000).selectExpr("concat('page-', id) AS url")
    reassigned_counts = Counter(
        values(find_reassigned_rows(input_df, 16, 20, "url"), "grown_shard")
    )
    assert set(reassigned_counts) == {16, 17, 18, 19}
    assert all(
        count == pytest.approx(40_000 / 20, rel=0.1)
        for count in reassigned_counts.values()
    )


def test_slots_are_contiguous_with_null_or_skewed_keys(spark):
    keys = [None] * 50 + [7] * 2000 + list(range(4000))
    input_df = documents(spark, [(key,) for key in keys])
    keys_by_shard = defaultdict(list)
    sharded_df = assign_shards(input_df, 3)
    assert sharded_df.columns == input_df.columns
    for shard, slot, key in values(sharded_df, "shard", "slot", "doc_id"):
        assert slot == len(keys_by_shard[shard])
        keys_by_shard[shard].append(-1 if key is None else key)
    assert sum(map(len, keys_by_shard.values())) == len(keys)
    assert all(
        shard_keys == sorted(shard_keys) for shard_keys in keys_by_shard.values()
    )


def test_written_shards_are_sorted_by_key(spark, tmp_path):
    write_shards(
        documents(spark, [(n * 7 % 500, "x") for n in range(500)]), f"{tmp_path}/out", 3
    )
    for shard in range(3):
        files = sorted((tmp_path / f"out/shard={shard}").glob("*.parquet"))
        ids = [
            n
            for file in files
            for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert ids == [n for n in range(500) if jump_consistent_hash(n, 3) == shard]
