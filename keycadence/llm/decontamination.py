"""Detect benchmark contamination in documents with Wu-Manber multi-pattern search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The symbols here are
words, and the patterns are all sliding windows of the benchmark items. The benchmark is broadcast
and indexed on the workers, so searching the corpus only requires a scan.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from keycadence.llm.arrays import list_array, lengths_to_row_indices, concat_ranges
from keycadence.llm.execution import cache_per_worker, sliced_udf, staged, struct_array
from keycadence.llm.words import ALPHANUMERIC, TokenizedTexts, scramble
from keycadence.operators.joins import null_safe_join

WINDOW_WORDS = 10
BENCHMARK_CHUNK_BYTES = 2**24

_BLOCK_WORDS = 3
_LANE_WORDS = 64
_ITEM_OVERHEAD_BYTES = 16
_HITS_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)


def _hash_ngrams(tokens: TokenizedTexts, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash only the n-grams at `starts`, so words that the search skips are never hashed."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = scramble(hashes + tokens.hashes(starts + offset))
    return hashes


class _PatternIndex:
    """Wu-Manber shift table and suffix buckets for benchmark patterns of a single length."""

    def __init__(self, items: TokenizedTexts, starts: np.ndarray, length: int):
        self.items, self.length = items, length
        self.block = min(_BLOCK_WORDS, (length + 1) // 2)
        self.last_block = length - self.block

        self.shifts = np.full(
            16 << len(starts).bit_length(), self.last_block + 1, np.uint8
        )
        for offset in range(self.last_block + 1):
            self.shifts[self._shift_places(items, starts + offset)] = (
                self.last_block - offset
            )

        keys = self._bucket_keys(items, starts)
        order = np.argsort(keys)
        self.starts = starts[order]
        # Deduplicate windows shared by several items so each pattern is compared only once.
        is_duplicate = self._equal(items, self.starts[1:], self.starts[:-1])
        self.offsets = np.flatnonzero(np.concatenate([[True], ~is_duplicate, [True]]))
        self.keys = keys[order[self.offsets[:-1]]]

    def search(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of each match that lies within a single text."""
        starts = self._scan(tokens)
        starts = starts[
            starts + self.length <= tokens.offsets[tokens.text_of(starts) + 1]
        ]
        keys = self._bucket_keys(tokens, starts)
        first_candidates = np.searchsorted(self.keys, keys)
        candidate_counts = (
            np.searchsorted(self.keys, keys, side="right") - first_candidates
        )
        starts = np.repeat(starts, candidate_counts)
        pattern_ids = concat_ranges(first_candidates, candidate_counts)
        is_match = self._equal(tokens, starts, self.starts[self.offsets[pattern_ids]])
        return starts[is_match], pattern_ids[is_match]

    def holders(self, text_indices: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Return (text index, item index) pairs for the items containing each matched pattern."""
        text_indices, pattern_ids = np.divmod(
            np.unique(text_indices * len(self.keys) + pattern_ids), len(self.keys)
        )
        occurrences = self.offsets[pattern_ids + 1] - self.offsets[pattern_ids]
        item_indices = self.items.text_of(
            self.starts[concat_ranges(self.offsets[pattern_ids], occurrences)]
        )
        return np.column_stack([np.repeat(text_indices, occurrences), item_indices])

    def _scan(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return candidate window starts from the shift table, vectorized over many cursors."""
        end = len(tokens) - self.length + 1
        cursors = np.arange(0, end, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._shift_places(tokens, cursors + self.last_block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _shift_places(self, tokens: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        return _hash_ngrams(tokens, starts, self.block) & (len(self.shifts) - 1)

    def _bucket_keys(self, tokens: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket patterns by suffix hash and sort each bucket by prefix hash."""
        suffix_hashes = _hash_ngrams(tokens, starts + self.last_block, self.block)
        return suffix_hashes << 32 | _hash_ngrams(tokens, starts, self.last_block) >> 32

    def _equal(
        self, tokens: TokenizedTexts, starts: np.ndarray, item_starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for offset in range(self.length if len(starts) else 0):
            operands = tokens.strings.take(starts + offset), self.items.strings.take(
                item_starts + offset
            )
            is_equal &= pc.equal(*operands).to_numpy(zero_copy_only=False)
        return is_equal


def _covered_spans(tokens: TokenizedTexts, is_covered: np.ndarray) -> pa.ListArray:
    """Return the spans of consecutive matched words in each text."""
    positions = np.flatnonzero(is_covered)
    text_indices = tokens.text_of(positions)
    positions -= tokens.offsets[text_indices]
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(text_indices) != 0) | (np.diff(positions) != 1)
    spans = struct_array(
        start=positions[is_boundary[:-1]], end=positions[is_boundary[1:]] + 1
    )
    return list_array(
        np.searchsorted(text_indices[is_boundary[:-1]], np.arange(len(tokens.offsets))),
        spans,
    )


class _BenchmarkMatcher:
    """Match texts against benchmark items, indexing short items separately to keep shifts large."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        tokens = _tokenize(items["text"].combine_chunks())
        window_counts = np.maximum(tokens.counts - window + 1, tokens.counts > 0)
        starts = concat_ranges(tokens.offsets[:-1], window_counts)
        lengths = np.minimum(tokens.counts, window)[
            lengths_to_row_indices(window_counts)
        ]
        self.tables = [
            _PatternIndex(tokens, starts[lengths == length], length)
            for length in np.unique(lengths).tolist()
        ]

    def hits(self, texts: pa.Array) -> pa.StructArray:
        tokens = _tokenize(texts)
        is_covered = np.zeros(len(tokens), bool)
        text_item_pairs = [np.empty((0, 2), np.int64)]
        for index in self.tables:
            starts, pattern_ids = index.search(tokens)
            for offset in range(index.length):
                is_covered[starts + offset] = True
            text_item_pairs.append(index.holders(tokens.text_of(starts), pattern_ids))
        text_indices, item_indices = np.unique(
            np.concatenate(text_item_pairs), axis=0
        ).T
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return struct_array(
            n_words=tokens.counts,
            spans=_covered_spans(tokens, is_covered),
            items=list_array(offsets, self.item_ids.take(item_indices)),
        )


def _build_search_columns(
    benchmark: DataFrame, window: int, chunk_bytes: int
) -> Iterator[Column]:
    """Build a search of `text` per benchmark chunk of at most `chunk_bytes` plus one item."""
    if not 0 < window < 256:
        raise ValueError("a window has 1 to 255 words")
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    item_bytes = (
        octet_length(concat_ws("", "item_id", "text")).cast("bigint")
        + _ITEM_OVERHEAD_BYTES
    )

    def assign_chunk(num_chunks: int) -> Column:
        return pmod(xxhash64("item_id", "text"), lit(num_chunks))

    def all_chunks_fit(num_chunks: int) -> bool:
        sizes = items.groupBy(assign_chunk(num_chunks)).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        return sizes.filter(col("bytes") > chunk_bytes).isEmpty()

    def build_search_column(chunk: DataFrame) -> Column:
        get_matcher = cache_per_worker(
            benchmark.sparkSession, _BenchmarkMatcher, chunk.toArrow(), window
        )

        def search_items(texts: pa.Array) -> pa.Array:
            return get_matcher().hits(texts)

        return sliced_udf(search_items, _HITS_SCHEMA)("text")

    num_chunks = 1
    while not all_chunks_fit(num_chunks):
        num_chunks *= 2
    return (
        build_search_column(items.filter(assign_chunk(num_chunks) == i))
        for i in range(num_chunks)
    )


def _with_hits(
    df: DataFrame, benchmark: DataFrame, window: int, chunk_bytes: int
) -> DataFrame:
    """Add `n_words`, `spans` and `items`. Each extra benchmark chunk costs another scan of `df`."""
    search_cols = _build_search_columns(benchmark, window, chunk_bytes)
    keyed = df.withColumn("text_hash", xxhash64("text"))
    join_keys = ["doc_id", "text_hash"]
    first_hits = keyed.withColumn("hits", next(search_cols)).select(
        *keyed.columns, "hits.*"
    )
    extra_hits = [
        staged(keyed.select(*join_keys, search_col.alias("hits"))).filter(
            "size(hits.spans) > 0"
        )
        for search_col in search_cols
    ]
    if not extra_hits:
        return first_hits
    array_cols = ("spans", "items")
    agg_exprs = (
        flatten(collect_set(f"hits.{name}")).alias(f"more_{name}")
        for name in array_cols
    )
    joined = null_safe_join(
        first_hits,
        reduce(DataFrame.union, extra_hits).groupBy(*join_keys).agg(*agg_exprs),
        join_keys,
    )
    return joined.withColumns(
        {name: concat(name, coalesce(f"more_{name}", array())) for name in array_cols}
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted."""

    def make_accumulator(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("bigint").alias("total"), max_end.cast("bigint").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        start, end = (greatest(acc["reach"], span[field]) for field in ("start", "end"))
        return make_accumulator(acc["total"] + end - start, end)

    return aggregate(spans, make_accumulator(lit(0), lit(0)), merge_span)["total"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    chunk_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and the matched `spans` and `items` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    is any `window` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if
    it is shorter. `spans` are sorted, end-exclusive word ranges whose union covers the `n_hit`
    matched words. `items` are the distinct ids of the matched items, as sorted strings. The
    benchmark is broadcast in chunks, each verified to hold at most `chunk_bytes` plus one item.

    A null or empty text has no words, in either input. An item with a null id can match but is not
    listed, and duplicate items count once. Null and duplicate document ids are passed through,
    other columns are ignored, and an empty benchmark matches nothing. Texts are never truncated,
    and empty input produces empty output.
    """
    hits = _with_hits(
        documents.select("doc_id", "text"), benchmark, window, chunk_bytes
    )
    return hits.withColumn("spans", sort_array("spans")).select(
        "doc_id",
        "n_words",
        _count_covered_words(col("spans")).alias("n_hit"),
        "spans",
        sort_array(array_distinct(array_compact("items"))).alias("items"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    chunk_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, with all columns unchanged."""
    packed = documents.select("doc_id", "text", struct("*").alias("document"))
    hits = _with_hits(packed, benchmark, window, chunk_bytes)
    return hits.filter(size("spans") == 0).select("document.*")
