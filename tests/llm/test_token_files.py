"""Test lossless round trips through the range coder and token files."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keycadence.llm import queries, range_coder, token_files
from keycadence.llm.queries import BYTE_TOKENIZER, tokenizer_file
from keycadence.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import documents
from tests.support import collect_records, values

RNG = np.random.default_rng(1)
STREAMS = {
    "none": np.zeros(0, int),
    "one": np.array([range_coder.MAX_ID]),
    "constant": np.full(5000, 7),
    "greatest": np.full(3000, range_coder.MAX_ID),
    "uniform": RNG.integers(0, 50_000, 20_001),
    "skewed": RNG.zipf(1.3, 300_000) % 50_000,
}


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def bits_per_id(ids: np.ndarray) -> float:
    block = range_coder.encode(ids)
    assert np.array_equal(range_coder.decode(block), ids)
    return 8 * len(block) / len(ids)


@pytest.mark.parametrize("name", STREAMS)
def test_range_coder_round_trip(name):
    assert np.array_equal(
        range_coder.decode(range_coder.encode(STREAMS[name])), STREAMS[name]
    )


def test_compression_uses_each_context_order():
    first, second = np.random.default_rng(2).integers(0, 16, (2, 100_000))
    assert bits_per_id(first * 1000) < 4 + 0.4
    assert bits_per_id(np.column_stack([first, first + 16]).ravel()) < 4 / 2 + 0.9
    third = (first + second) % 16 + 32
    assert (
        bits_per_id(np.column_stack([first, second + 16, third]).ravel()) < 8 / 3 + 1.4
    )


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = range_coder.encode(STREAMS["uniform"])
    for offset in (0, 5, 30, len(block) // 2, len(block) - 1):
        with pytest.raises(range_coder.CorruptBlockError):
            range_coder.decode(
                block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
            )
        with pytest.raises(range_coder.CorruptBlockError):
            range_coder.decode(block[:offset])
    for invalid_id in (-1, range_coder.MAX_ID + 1):
        with pytest.raises(ValueError, match="between"):
            range_coder.encode(np.array([invalid_id]))


@pytest.fixture(scope="module")
def encoder():
    small_cache_encoder = token_files._Encoder(
        Path(tokenizer_file(BYTE_TOKENIZER)).read_text("utf-8")
    )
    small_cache_encoder.cache.capacity = 40
    return small_cache_encoder


FRAGMENTS = [
    *" \n\t\xa0 　\x1c\x85'.,!a1é😀漢",
    " ",
    "'s",
    "ll",
    "the",
    "<|endoftext|>",
]


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
@settings(deadline=None, database=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.by_word and encoder.encode(pa.array(texts)).to_pylist() == expected


def test_whitespace_before_special_token_is_not_split():
    cold_cache_encoder = token_files._Encoder(
        Path(tokenizer_file(BYTE_TOKENIZER)).read_text("utf-8")
    )
    for texts in (["a\n", "\n<|endoftext|>"], ["a\n\n<|endoftext|>"]):
        expected = [
            cold_cache_encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert cold_cache_encoder.encode(pa.array(texts)).to_pylist() == expected


def test_query_matches_reference_tokenizer(spark, corpus_folder, texts_by_id):
    doc_ids = sorted(texts_by_id)
    expected = []
    start = 0
    for doc_id, ids in zip(
        doc_ids, reference_token_ids(BYTE_TOKENIZER, map(texts_by_id.get, doc_ids))
    ):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        start += len(ids) + 1
    result_df = queries.range_coded_tokens(spark, corpus_folder)
    assert values(result_df, *result_df.columns) == expected


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_small_blocks_round_trip_with_null_and_duplicate_doc_ids(
    spark, configure, tmp_path, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n // 2, f"Text {n // 2} " * (n // 2 % 7) or None) for n in range(120)]
    rows += [(None, "Last " * 90)] * 2
    path = f"{tmp_path}/tokens"
    write_token_files(
        documents(spark, rows[::-1]), path, tokenizer_file(name), 9, block_ids=40
    )
    records = sorted(
        collect_records(read_token_files(spark, path)), key=lambda row: row["start"]
    )
    expected = [
        [*ids, 9] for ids in reference_token_ids(name, [text for _, text in rows])
    ]
    assert [row["doc_id"] for row in records] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in records] == expected
    assert [row["start"] for row in records] == np.cumsum(
        [0, *map(len, expected[:-1])]
    ).tolist()
    assert spark.read.parquet(path).count() > 15


def test_reading_corrupt_file_raises(spark, tmp_path):
    path = f"{tmp_path}/tokens"
    write_token_files(
        documents(spark, [(1, "some text")]), path, tokenizer_file(BYTE_TOKENIZER)
    )
    blocks = pq.read_table(path)
    truncated_data = pa.array([data[:-1] for data in blocks["data"].to_pylist()])
    corrupt_blocks = blocks.drop_columns("data").append_column("data", truncated_data)
    pq.write_table(corrupt_blocks, tmp_path / "damaged.parquet")
    with pytest.raises(Exception, match="damaged or cut off"):
        read_token_files(spark, f"{tmp_path}/damaged.parquet").collect()
