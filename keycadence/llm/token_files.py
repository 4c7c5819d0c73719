"""Write a corpus as a single stream of token ids in range-coded blocks, and read it back.

Each block contains whole documents and can be decoded independently (see `range_coder`). Blocks
are stored as rows of uncompressed Parquet files, along with their documents' ids and lengths. This
lets Spark's own writer commit each file exactly once, on any storage, even when tasks are retried.
"""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64, zeroifnull
from tokenizers import Tokenizer

from keycadence.llm import range_coder
from keycadence.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    unpack_binary,
)
from keycadence.llm.execution import cache_per_worker, iter_slices
from keycadence.llm.word_cache import WordCache
from keycadence.llm.words import build_byte_table

BLOCK_IDS = 2**22

_SLICE_BYTES = 2**23
_WORDS_PER_CALL = 256
# Bytes that can never start a UTF-8 whitespace character, in any script.
_NON_WHITESPACE_BYTES = build_byte_table(rb"[^\x00-\x20\xC2\xE1-\xE3]")
_BLOCKS_SCHEMA = (
    "part int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "data binary"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**25),
    "parquet.page.size.row.check.min": "1",
}


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether this is plain byte-level BPE, where a space or newline starts a new word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model["dropout"]
        )
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


class _Encoder:
    """Tokenizer wrapper that caches ids per word when that matches encoding the whole text."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer threads, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.by_word = _is_plain_byte_level_bpe(config)
        # An added token ends the preceding text, so the whitespace before it must not be split.
        added_prefixes = b"".join(
            token["content"].encode()[:1] for token in config["added_tokens"]
        )
        self.solid = bytes(
            flag and byte not in added_prefixes
            for byte, flag in enumerate(_NON_WHITESPACE_BYTES)
        )
        self.cache = WordCache(self._encode_words)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_word:
            return self._encode_whole(texts.fill_null(""))
        offsets, data = unpack_binary(texts)
        is_non_space = np.frombuffer(
            (data.tobytes() + b" ").translate(self.solid), bool
        )
        precedes_non_space = is_non_space[1:].copy()
        precedes_non_space[offsets[offsets > 0] - 1] = False
        is_separator = (data == ord(" ")) | (data == ord("\n"))
        return self.cache.encode(offsets, data, is_separator & precedes_non_space)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self.tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.int32)
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per tokenizer call, then split the ids by word using byte offsets."""
        offsets, data = unpack_binary(words)
        first_bytes = data[offsets[:-1]]
        second_bytes = data.take(offsets[:-1] + 1, mode="clip").tobytes()
        can_merge = ((first_bytes == ord(" ")) | (first_bytes == ord("\n"))) & (
            np.diff(offsets) > 1
        )
        can_merge &= np.frombuffer(second_bytes.translate(self.solid), bool)
        can_merge[::_WORDS_PER_CALL] = False
        chunks = binary_array(offsets[np.append(~can_merge, True)], data).view(
            pa.string()
        )
        ids = self._encode_whole(chunks).values.to_numpy()
        return list_array(
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets), ids
        )


def _rebatch_into_blocks(
    batches: Iterable[pa.Table], block_ids: int
) -> Iterator[pa.Table]:
    """Yield a table each time the documents reach `block_ids` ids. The last may be smaller."""
    pending, remaining = [], block_ids
    for batch in batches:
        while batch.num_rows:
            cum_lengths = np.cumsum(batch["length"].to_numpy())
            num_docs = min(
                int(np.searchsorted(cum_lengths, remaining)) + 1, batch.num_rows
            )
            pending.append(batch[:num_docs])
            batch = batch[num_docs:]
            remaining = remaining - cum_lengths[num_docs - 1]
            if remaining <= 0:
                yield pa.concat_tables(pending)
                pending, remaining = [], block_ids
    if pending:
        yield pa.concat_tables(pending)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int = 0,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write each document's token ids, followed by `eos_token_id`, in ascending `doc_id` order.

    `tokenizer_file` is a local file in the `tokenizers` library's format. Texts are not truncated
    and no special tokens are added. A block ends with the document that brings it to at least
    `block_ids` ids. Fails if `path` exists.

    A null or empty text produces only the EOS token. Null `doc_id`s sort last, ties are broken by
    the hash of the text, and duplicate rows are kept. Other columns are ignored, and empty input
    produces files with no blocks.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(documents.sparkSession, _Encoder, tokenizer_json)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                ids = get_encoder().encode(batch["text"][rows])
                lengths = ids.value_lengths().to_numpy().astype(np.int64) + 1
                yield pa.table(
                    {"doc_id": batch["doc_id"][rows], "ids": ids, "length": lengths}
                )

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for block in _rebatch_into_blocks(tokenize(batches), block_ids):
            lengths = block["length"].to_numpy()
            ids = np.concatenate(
                [chunk.flatten().to_numpy() for chunk in block["ids"].chunks]
            )
            ids = np.insert(ids, np.cumsum(lengths - 1), eos_token_id)
            list_offsets = np.array([0, block.num_rows])
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "n_ids": [len(ids)],
                    "doc_ids": list_array(
                        list_offsets, block["doc_id"].combine_chunks()
                    ),
                    "lengths": list_array(list_offsets, lengths),
                    "data": [range_coder.encode(ids)],
                }
            )
            offset += len(ids)

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(compress, _BLOCKS_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids = range_coder.decode(batch["data"][row].as_py())
            lengths = batch["lengths"][row].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            if offsets[-1] != len(ids):
                raise range_coder.CorruptBlockError(
                    "a token block does not fit its documents"
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"][row].values,
                    "start": batch["start"][row].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": binary_array(offsets, ids),
                }
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, its `start` offset in the stream, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, including the EOS token. A corrupt block
    fails the read.
    """
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # There is one row per write task, so at most `spark.sql.shuffle.partitions` rows.
    partition_offsets = (
        blocks.groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
        .select(
            "part",
            zeroifnull(F.sum("n_ids").over(preceding_window)).alias("part_start"),
        )
    )
    blocks_with_start = blocks.join(broadcast(partition_offsets), "part").select(
        (col("part_start") + col("offset")).alias("start"), "doc_ids", "lengths", "data"
    )
    return blocks_with_start.mapInArrow(_decode_blocks, _DOCUMENTS_SCHEMA)
