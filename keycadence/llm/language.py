"""Identify the language of a text by cross-parsing it against labelled text.

See Ziv and Merhav, "A Measure of Relative Entropy between Individual Sequences" (1993). A text is
greedily split into the longest phrases that occur in a language's sample, using a suffix automaton
that takes one step per byte. Each phrase costs the bits needed for a pointer into that sample, so
samples of different lengths are comparable. The language with the fewest bits per byte is chosen.
"""

import math
from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
)

from keycadence.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    unpack_binary,
)
from keycadence.llm.execution import cache_per_worker, sliced_udf, struct_array
from keycadence.operators.ordered import top_n_per_group

UNDETERMINED = "und"
SAMPLE_BYTES = 2**18
SAMPLE_ROWS = 256
MIN_SCORE = 0.65
MAX_ENTROPY = 6.0

_LETTER_PATTERN = r"\p{L}"
_MIN_SAMPLE_BYTES = 64
_LANE_BYTES = 512
_SPACE, _PADDING = 0x20, 0x00
_LETTER_TRANSLATION_TABLE = bytes(
    b if b >= 0x80 or bytes([b]).islower() else _SPACE for b in range(256)
)
_PREDICTION_SCHEMA = "lang_pred string, score double, entropy double"


def _normalize(texts: pa.Array) -> list[bytes]:
    """Return lowercase UTF-8 bytes, collapsing each run of ASCII non-letters to one space."""
    offsets, data = unpack_binary(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTER_TRANSLATION_TABLE), np.uint8)
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    is_extra_space[offsets] = False
    new_offsets = (
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    ).tolist()
    normalized = data[~is_extra_space[:-1]].tobytes()
    return [normalized[start:end] for start, end in zip(new_offsets, new_offsets[1:])]


def _build_suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Build the minimal suffix automaton for `symbols` and return each state's transitions.

    The paths from state 0 spell exactly the substrings of `symbols`.
    """
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(edges: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(edges)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class _CrossParser:
    """Suffix automaton stored as a lookup table, where a missing transition starts a new phrase.

    Each entry is the offset of the next state's row. Entries that start a phrase store it as a
    negative index, so the sign bit flags the new phrase and lookups need no branching.
    """

    def __init__(self, sample: bytes):
        self.bits_per_phrase = math.log2(len(sample) + 256)
        known = [_PADDING, *sorted(set(sample) - {_PADDING})]
        self.alphabet = bytes(
            known.index(b) if b in known else len(known) for b in range(256)
        )
        transitions = _build_suffix_automaton(sample.translate(self.alphabet))
        # Add a sentinel state with no transitions, used at the start and after an unknown byte.
        table = np.zeros((len(transitions) + 1, len(known) + 1), np.int32)
        states = lengths_to_row_indices([len(edges) for edges in transitions])
        table[states, [symbol for edges in transitions for symbol in edges]] = [
            target for edges in transitions for target in edges.values()
        ]
        restarts = np.where(table[0] > 0, table[0], len(transitions)) - len(table)
        np.copyto(table, restarts, where=table == 0)
        table[:, 0] = len(transitions)
        table *= table.shape[1]
        self.table = table.ravel()
        self.start = int(table[0, 0])

    def phrases(self, lane_data: bytes) -> np.ndarray:
        """Count the phrases in each lane.

        `lane_data` is column-major: the first byte of every lane, then the second, and so on.
        """
        steps = np.frombuffer(lane_data.translate(self.alphabet), np.uint8).reshape(
            _LANE_BYTES, -1
        )
        states = np.full(steps.shape[1], self.start, np.int32)
        phrase_counts = np.zeros(steps.shape[1], np.int32)
        for symbols in steps:
            states = self.table.take(states + symbols)
            phrase_counts -= states >> 31
        return phrase_counts


class _LanguageClassifier:
    """Vectorised classifier that splits texts into fixed-size lanes, each starting a new phrase."""

    def __init__(self, samples: Mapping[str, bytes]):
        self.labels = pa.array([*sorted(samples), UNDETERMINED])
        self.parsers = [_CrossParser(samples[language]) for language in sorted(samples)]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        normalized = _normalize(texts)
        lengths = np.array([len(text) for text in normalized])
        lane_counts = -(-lengths // _LANE_BYTES)
        padded = b"".join(text + bytes(-len(text) % _LANE_BYTES) for text in normalized)
        lane_data = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.tobytes()
        bits = np.zeros((max(len(self.parsers), 1), len(texts)))
        for row, parser in zip(bits, self.parsers):
            phrase_counts = np.diff(
                lengths_to_offsets(parser.phrases(lane_data))[
                    lengths_to_offsets(lane_counts)
                ]
            )
            # The last phrase is cut off by the end of the text, not a mismatch, so count it as half.
            row[:] = (phrase_counts - 0.5) * parser.bits_per_phrase

        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        is_classified = has_letter.to_numpy(zero_copy_only=False) & bool(self.parsers)
        min_bits = bits.min(axis=0)
        return struct_array(
            lang_pred=self.labels.take(
                np.where(is_classified, bits.argmin(axis=0), len(self.parsers))
            ),
            score=is_classified / np.exp2(min_bits - bits).sum(axis=0),
            entropy=pa.array(min_bits / np.maximum(lengths, 1), mask=~is_classified),
        )


def _sample_excerpts(texts: list[bytes], byte_budget: int) -> bytes:
    """Concatenate the middle of each text, splitting `byte_budget` as evenly as lengths allow."""
    excerpts = []
    for i, text in enumerate(sorted(texts, key=lambda text: (len(text), text))):
        excerpt_length = min(len(text), byte_budget // (len(texts) - i))
        start = (len(text) - excerpt_length) // 2
        excerpts.append(text[start : start + excerpt_length])
        byte_budget -= excerpt_length
    return b"".join(excerpts)


def train_language_model(
    labelled_df: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    sample_rows: int = SAMPLE_ROWS,
) -> dict[str, bytes]:
    """Train a model that maps each `lang` to a sample of its normalised `text`.

    The model size is bounded: at most `sample_rows` distinct texts per language are sampled by
    hash, and `sample_bytes` is split equally across languages. Each worker needs about 300 bytes of
    memory per sample byte. Rows with a null `lang` or no letters are ignored, texts are
    deduplicated, and the result does not depend on row order. Raises ValueError if a language would
    get fewer than 64 bytes.
    """
    valid_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    valid_df = valid_df.selectExpr(
        "string(lang) AS lang",
        "make_valid_utf8(text) AS text",
        "xxhash64(text) AS draw",
    )
    counts_df = valid_df.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts")
    )
    max_languages = sample_bytes // _MIN_SAMPLE_BYTES
    language_counts = counts_df.limit(max_languages + 1).toArrow()
    if language_counts.num_rows > max_languages:
        raise ValueError(
            f"sample_bytes is too small for over {max_languages} languages"
        )
    if not language_counts.num_rows:
        return {}
    bytes_per_language = sample_bytes // language_counts.num_rows
    rows_per_language = min(sample_rows, bytes_per_language // _MIN_SAMPLE_BYTES)

    def build_sample(group: pa.Table) -> pa.Table:
        sample = _sample_excerpts(
            _normalize(group["text"].combine_chunks()), bytes_per_language
        )
        return pa.table({"lang": group["lang"][:1], "sample": [sample]})

    candidates_df = (
        valid_df.join(
            broadcast(labelled_df.sparkSession.createDataFrame(language_counts)), "lang"
        )
        .filter(pmod("draw", greatest("texts", lit(1))) < 2 * rows_per_language + 32)
        .distinct()
    )
    selected_df = top_n_per_group(
        candidates_df, ["lang"], ["draw"], rows_per_language, "rank"
    )
    samples_df = selected_df.groupBy("lang").applyInArrow(
        build_sample, "lang string, sample binary"
    )
    return {language: bytes(sample) for language, sample in samples_df.collect()}


def _predict_language(documents: DataFrame, samples: Mapping[str, bytes]) -> Column:
    get_classifier = cache_per_worker(
        documents.sparkSession, _LanguageClassifier, dict(samples)
    )

    def cross_parse(texts: pa.Array) -> pa.Array:
        return get_classifier().predict(texts)

    return sliced_udf(cross_parse, _PREDICTION_SCHEMA)(make_valid_utf8("text"))


def identify_languages(documents: DataFrame, samples: Mapping[str, bytes]) -> DataFrame:
    """Predict the language of each document from its full text.

    Returns one row per input row with `doc_id`, `lang_pred`, `score` and `entropy`. `score` is the
    predicted language's likelihood, normalised over the model's languages. `entropy` is its cost in
    bits per byte, which is high for text in an unknown language. Ties go to the label that sorts
    first. If the text is null or has no letters, or the model is empty, the prediction is `und`
    with score 0 and null entropy. Null and duplicate ids are passed through, other columns are
    ignored, and empty input produces empty output.
    """
    predictions_df = documents.select(
        "doc_id", _predict_language(documents, samples).alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    samples: Mapping[str, bytes],
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    max_entropy: float = MAX_ENTROPY,
) -> DataFrame:
    """Return the rows confidently classified as one of the `wanted` languages, unchanged.

    `wanted` defaults to all languages in the model. A row is dropped if its text has no letters,
    its score is below `min_score`, or its entropy exceeds `max_entropy` bits per byte. If the model
    is empty, only rows without letters are dropped.
    """
    if not samples:
        return documents.filter(col("text").rlike(_LETTER_PATTERN))
    prediction = _predict_language(documents, samples)
    return documents.filter(
        prediction["lang_pred"].isin(list(samples if wanted is None else wanted))
        & (prediction["score"] >= min_score)
        & (prediction["entropy"] <= max_entropy)
    )
