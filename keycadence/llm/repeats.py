"""Deduplicate repeated passages using seed-and-extend matching on winnowed anchors.

See Schleimer, Wilkerson and Aiken, "Winnowing" (2003). Each window of words selects its
minimum-hash n-gram as its anchor, so identical windows have identical anchors. A seed is one
occurrence of an anchor plus the surrounding words covered by its windows. Seeds with a unique
anchor are dropped early. The rest are compared with the first seed of their anchor, and the match
is extended word by word in both directions. Unresolved windows may still duplicate another seed,
so they are joined on anchor and extension. The result is exact and avoids an all-pairs comparison
of an anchor's seeds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from keycadence.llm.arrays import concat_ranges, run_offsets
from keycadence.llm.counting import map_with_counts
from keycadence.llm.execution import sliced_udf, staged, struct_array
from keycadence.llm.words import TokenizedTexts
from keycadence.operators.joins import null_safe_join

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
SEEDS_PER_SALT = 2048

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_SEEDS_SCHEMA = (
    "doc_id bigint, text_hash bigint, position bigint, anchor bigint, occurrences bigint, "
    "before string, n_before bigint, after string, n_after bigint"
)
_CLEANED_TEXT_SCHEMA = "text string, n_words bigint, n_removed bigint"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class _SeedFeatures:
    """The anchors in a block of documents, each with the range of windows that selected it."""

    def __init__(self, block: pa.Table, window: int, anchor: int):
        self.documents = block.select(_DOCUMENT_KEYS)
        self.anchor = anchor
        self.words = TokenizedTexts(block["text"].combine_chunks())
        ngram_starts = np.arange(len(self.words) - anchor + 1)
        hashes = self.words.phrase_hashes(ngram_starts, anchor)
        # Pack the position into the low bits so that ties resolve to the leftmost n-gram.
        minima = _sliding_minimum(
            hashes << 32 | ngram_starts.astype(np.uint64), window - anchor + 1
        )
        window_starts = self.words.window_starts(window)
        anchor_positions = (minima[window_starts] & 0xFFFFFFFF).astype(np.int64)
        runs = run_offsets(anchor_positions)
        self.positions = anchor_positions[runs[:-1]]
        self.starts = window_starts[runs[:-1]]
        self.ends = window_starts[runs[1:] - 1] + window
        self.hashes = hashes[self.positions]

    def result(self, counts: np.ndarray) -> pa.Table:
        """Return seeds with a repeated anchor. `before` and `after` are ordered outward from it."""
        repeated = np.flatnonzero(counts > 1)
        positions = self.positions[repeated]
        doc_indices = self.words.text_of(positions)
        n_before = positions - self.starts[repeated]
        n_after = self.ends[repeated] - positions - self.anchor
        return pa.table(
            {
                **{
                    name: self.documents[name].take(doc_indices)
                    for name in _DOCUMENT_KEYS
                },
                "position": positions - self.words.offsets[doc_indices],
                "anchor": self.hashes[repeated].view(np.int64),
                "occurrences": counts[repeated],
                "before": self.words.joined(
                    -concat_ranges(1 - positions, n_before), n_before
                ),
                "n_before": n_before,
                "after": self.words.joined(
                    concat_ranges(positions + self.anchor, n_after), n_after
                ),
                "n_after": n_after,
            }
        )


def _with_document_keys(documents: DataFrame) -> DataFrame:
    text_hash = xxhash64("text").alias("text_hash")
    return documents.select(col("doc_id").cast("bigint"), text_hash, "text")


def _occurrence_sort_key() -> Column:
    """Return a key that sorts occurrences by document and position, with null ids last."""
    return struct(isnull("doc_id").alias("is_unnamed"), *_DOCUMENT_KEYS, "position")


def _count_matching_words(side: str) -> Column:
    """Count the consecutive words on one side of the anchor that match the first seed."""
    current = col(side)
    first = col(f"first.{side}")
    word_matches = zip_with(
        split(current, " "), split(first, " "), lambda a, b: a.eqNullSafe(b)
    )
    return when(current == first, col(f"n_{side}")).otherwise(
        array_position(word_matches, False) - 1
    )


def _extend_seeds(seeds: DataFrame, seeds_per_salt: int) -> DataFrame:
    """Add each seed's `left` and `right` match lengths against the first seed of its anchor and salt.

    A first seed has no match. Context is kept only for seeds with unresolved windows: those that
    differ from their first seed, and the first seeds of an anchor that has several salts.
    """
    num_salts = ceil(col("occurrences") / seeds_per_salt)
    salted = seeds.withColumn(
        "salt", pmod(xxhash64(*_DOCUMENT_KEYS, "position"), num_salts)
    )
    anchor_window = Window.partitionBy("anchor", "salt").orderBy(
        asc_nulls_last("doc_id"), "text_hash", "position"
    )
    first_seed = F.first(
        struct(_occurrence_sort_key().alias("place"), "before", "after")
    )
    is_first = col("first.place") == _occurrence_sort_key()
    extended = salted.withColumn(
        "first",
        first_seed.over(anchor_window.rowsBetween(Window.unboundedPreceding, 0)),
    ).withColumns(
        {
            "left": when(is_first, -1).otherwise(_count_matching_words("before")),
            "right": when(is_first, -1).otherwise(_count_matching_words("after")),
        }
    )
    is_unresolved = when(is_first, num_salts > 1).otherwise(
        expr("left < n_before OR right < n_after")
    )
    context = struct("anchor", "before", "n_before", "after", "n_after")
    return extended.select(
        *(*_DOCUMENT_KEYS, "position", "left", "right"),
        col("first.place.doc_id").alias("source_id"),
        when(is_unresolved, context).alias("context"),
    )


def _match_unresolved_windows(extended: DataFrame, context_words: int) -> DataFrame:
    """Return a match for each unresolved window that duplicates an earlier one.

    `context_words` is the number of words in a window outside its anchor.
    """
    seeds = extended.filter("context IS NOT NULL").select(
        _occurrence_sort_key().alias("place"),
        col("left").alias("matched_left"),
        col("right").alias("matched_right"),
        "context.*",
    )
    extension_hash = xxhash64(
        "left", F.slice("before", 1, "left"), F.slice("after", 1, "right")
    )
    windows = (
        seeds.withColumns({side: split(side, " ") for side in ("before", "after")})
        .withColumn(
            "left", explode(sequence(context_words - col("n_after"), "n_before"))
        )
        .withColumn("right", context_words - col("left"))
        .filter("left > matched_left OR right > matched_right")
        .select("place", "left", "right", "anchor", extension_hash.alias("extension"))
    )
    first_occurrences = (
        windows.groupBy("anchor", "extension")
        .agg(F.min("place").alias("first"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicates = null_safe_join(
        windows, first_occurrences, ["anchor", "extension"], "inner"
    ).filter("place != first")
    source_id = col("first.doc_id").alias("source_id")
    return duplicates.select("place.*", "left", "right", source_id).drop("is_unnamed")


def _find_maximal_repeats(
    keyed_docs: DataFrame, window: int, anchor: int, seeds_per_salt: int
) -> DataFrame:
    if not 0 < anchor <= window:
        raise ValueError("an anchor has at least one word and fits into a window")
    seeds = map_with_counts(
        keyed_docs, lambda block: _SeedFeatures(block, window, anchor), _SEEDS_SCHEMA
    )
    extended = staged(_extend_seeds(seeds, seeds_per_salt))
    matches = (
        extended.filter(col("left") + anchor + col("right") >= window)
        .drop("context")
        .unionByName(_match_unresolved_windows(extended, window - anchor))
        .select(
            *(*_DOCUMENT_KEYS, "source_id"),
            (col("position") - col("left")).alias("start"),
            (col("position") + anchor + col("right")).alias("end"),
        )
    )
    document_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    return (
        matches.withColumn("opening", span_start)
        .withColumn("opening", F.max("opening").over(document_window))
        .groupBy(*_DOCUMENT_KEYS, col("opening").alias("start"))
        .agg(F.max("end").alias("end"), F.min("source_id").alias("source_id"))
    )


def find_repeats(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    anchor: int = ANCHOR_WORDS,
    seeds_per_salt: int = SEEDS_PER_SALT,
) -> DataFrame:
    """Return maximal spans of repeated words as `doc_id`, `start`, `end` (exclusive), `source_id`.

    Words are split on ASCII whitespace and compared without normalization. A word is repeated if
    it is part of `window` consecutive words that also start earlier, either in a document with a
    smaller id or in the same document. `source_id` is a document containing an earlier occurrence
    of part of the span. `anchor` and `seeds_per_salt` affect performance but not the spans.

    Null texts and texts shorter than `window` words have no spans. Null ids sort last. Different
    texts with the same id are ordered by hash, and duplicate rows count as a single document.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    return _find_maximal_repeats(
        _with_document_keys(documents), window, anchor, seeds_per_salt
    ).drop("text_hash")


def _cut_out(texts: pa.Array, edges: pa.ListArray) -> pa.StructArray:
    """Remove the words in each sorted start/end pair of `edges`, including trailing whitespace."""
    words = TokenizedTexts(texts)
    cleaned = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row, row_edges in enumerate(edges.to_pylist()):
        if row_edges:
            text = cleaned[row]
            starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
            byte_offsets = np.append(starts - words.text_starts[row], len(text))[
                row_edges
            ].tolist()
            retained_ranges = zip(
                [0, *byte_offsets[1::2]], [*byte_offsets[0::2], len(text)]
            )
            cleaned[row] = b"".join(text[start:end] for start, end in retained_ranges)
            n_removed[row] = sum(row_edges[1::2]) - sum(row_edges[0::2])
    cleaned_texts = pa.array(cleaned, pa.binary()).view(pa.string())
    return struct_array(text=cleaned_texts, n_words=words.counts, n_removed=n_removed)


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    anchor: int = ANCHOR_WORDS,
    seeds_per_salt: int = SEEDS_PER_SALT,
) -> DataFrame:
    """Remove repeated spans, returning `doc_id`, `text`, `n_words` and `n_removed` per input row.

    The spans are those that `find_repeats` detects in the original input. Each remaining word
    keeps its trailing whitespace, and a null text stays null.
    """
    keyed_docs = _with_document_keys(documents)
    span_boundaries = staged(
        _find_maximal_repeats(keyed_docs, window, anchor, seeds_per_salt)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(flatten(collect_list(array("start", "end")))).alias("edges"))
    )
    cleaned = sliced_udf(_cut_out, _CLEANED_TEXT_SCHEMA)("text", "edges").alias("kept")
    return (
        null_safe_join(keyed_docs, span_boundaries, _DOCUMENT_KEYS)
        .select("doc_id", cleaned)
        .select("doc_id", "kept.*")
    )
