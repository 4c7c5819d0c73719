"""Detect license statements using conditional compression.

Passages around cue words are compressed using each template as a raw Zstandard dictionary. The
templates that save the most bytes relative to their length become candidates. Compression cannot
distinguish "version 2" from "version 3", so each candidate is then verified by word-level alignment.
"""

import difflib
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    arrow_udf,
    get,
    greatest,
    lit,
    make_valid_utf8,
    sort_array,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from keycadence.llm.execution import cache_per_worker
from keycadence.llm.license_templates import (
    CATEGORIES,
    CUE_PATTERN,
    RESTRICTION_WORDS,
    LICENSE_NAME_WORDS,
    TEMPLATES,
    LicenseTemplate,
)

TOLERANCE = 0.2

_WINNING_SHARE = 0.25
_COMPRESSION_LEVEL = 9
_WORD_BYTES = 4
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_NEGATION_PATTERN = re.compile(
    r"(?i)\b(not|cannot|never|no longer|\w+n['’]t)( be| been)? +\Z"
)
_NEGATION_LOOKBEHIND_CHARS = 32
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "license": pa.string(),
            "category": pa.string(),
            "wording": pa.string(),
            "saved_bytes": pa.int64(),
            "differences": pa.list_(
                pa.struct({"expected": pa.string(), "found": pa.string()})
            ),
        }
    )
)


class _TemplateMatch(NamedTuple):
    """A verified match over a range of words. Overlaps are resolved by highest `merit` score."""

    merit: int
    start: int
    end: int
    details: dict


def _normalize_word(word: str) -> str:
    return word.lower().removesuffix(".0").replace("licenc", "licens")


def _encode_words(words: Sequence[str], pad_byte: bytes) -> bytes:
    """Encode words as fixed-width hashes so that compression savings reflect only shared phrases.

    The compressed size of raw words would vary by more than a short notice can save. The padding
    stops Zstandard from storing the block uncompressed, which would hide small savings.
    """
    hashes = b"".join(zlib.crc32(word.encode()).to_bytes(_WORD_BYTES) for word in words)
    return pad_byte * 64 + hashes + pad_byte * 64


def _apply_negation(text: str, finding: dict) -> dict:
    """Mark a finding as altered if a negation directly precedes it, as in "not licensed under"."""
    negation = _NEGATION_PATTERN.search(
        text, max(finding["start"] - _NEGATION_LOOKBEHIND_CHARS, 0), finding["start"]
    )
    if not negation:
        return finding
    differences = [
        {"expected": "", "found": negation[0].lower().strip()},
        *finding["differences"],
    ]
    return finding | {
        "start": negation.start(),
        "wording": "altered",
        "differences": differences,
    }


class _CompiledTemplate:
    """A license template preprocessed for dictionary compression and word alignment."""

    def __init__(self, template: LicenseTemplate, tolerance: float):
        self.template = template
        self.words = [
            _normalize_word(word) for word in _WORD_PATTERN.findall(template.text)
        ]
        self.allowed_edits = int(tolerance * len(self.words))
        content = _encode_words(self.words, b"+")
        zstd_dict = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zstd_dict)
        self.full_saving = _WORD_BYTES * len(self.words)

    def confirm(self, words: Sequence[str], saved_bytes: int) -> _TemplateMatch | None:
        """Return the closest match, or None if it needs too many edits or names another license."""
        edit_distance, start, end = self._align(np.array(words, object))
        if edit_distance > self.allowed_edits:
            return None
        found = words[start:end]
        opcodes = difflib.SequenceMatcher(
            None, self.words, found, autojunk=False
        ).get_opcodes()
        changes = [
            (self.words[i1:i2], found[j1:j2])
            for tag, i1, i2, j1, j2 in opcodes
            if tag != "equal"
        ]
        missing_words = {word for expected, _ in changes for word in expected}
        changed_words = missing_words.union(*(added for _, added in changes))
        if changed_words & LICENSE_NAME_WORDS or any(
            word[0].isdigit() for word in missing_words
        ):
            return None
        wording = (
            "altered"
            if changed_words & RESTRICTION_WORDS
            else "reworded" if changes else "exact"
        )
        details = {
            "license": self.template.license,
            "category": self.template.category,
            "wording": wording,
            "saved_bytes": saved_bytes,
            "differences": [
                {"expected": " ".join(a), "found": " ".join(b)} for a, b in changes
            ],
        }
        return _TemplateMatch(len(self.words) - 2 * edit_distance, start, end, details)

    def _align(self, words: np.ndarray) -> tuple[int, int, int]:
        """Return (edit distance, start, end) for the span of `words` closest to the template."""
        edit_cost = len(words) + 1
        insertion_costs = np.arange(edit_cost) * edit_cost
        # Each cell packs two values: edit distance * `edit_cost` + the start index of its span.
        row = np.arange(edit_cost)
        for word in self.words:
            prev_row, row = row, row + edit_cost
            np.minimum(
                row[1:], prev_row[:-1] + edit_cost * (words != word), out=row[1:]
            )
            row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
        end = len(words) - int(row[::-1].argmin())
        return *divmod(int(row[end]), edit_cost), end


class _LicenseScanner:
    def __init__(self, templates: Sequence[tuple], cues: str, tolerance: float):
        self.cues = re.compile(cues)
        self.dictionaries = [
            _CompiledTemplate(LicenseTemplate(*fields), tolerance)
            for fields in templates
        ]
        self.plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        segments = (
            part for d in self.dictionaries for part in self.cues.split(d.template.text)
        )
        self.reach = int(max(map(len, segments)) * (1 + tolerance)) + 16
        self.stride = max(len(d.words) + d.allowed_edits for d in self.dictionaries)
        self.matches = lru_cache(2**10)(self._matches)

    def findings(self, text: str) -> list[dict]:
        """Return the license statements in order, scanning long passages in overlapping blocks."""
        results = []
        for passage in self._passages(text):
            tokens = list(_WORD_PATTERN.finditer(text, *passage))
            words = tuple(_normalize_word(token[0]) for token in tokens)
            matches = [
                match._replace(start=match.start + offset, end=match.end + offset)
                for offset in range(0, max(len(words) - self.stride, 1), self.stride)
                for match in self.matches(words[offset : offset + 2 * self.stride])
            ]
            is_covered = np.zeros(len(words), bool)
            for _, start, end, details in sorted(
                matches, key=lambda match: -match.merit
            ):
                if not is_covered[start:end].any():
                    is_covered[start:end] = True
                    span = {
                        "start": tokens[start].start(),
                        "end": tokens[end - 1].end(),
                    }
                    results.append(_apply_negation(text, span | details))
        return sorted(results, key=lambda finding: finding["start"])

    def _passages(self, text: str) -> list[list[int]]:
        passages = []
        for cue in self.cues.finditer(text):
            if not passages or cue.start() - self.reach > passages[-1][1]:
                passages.append([max(cue.start() - self.reach, 0), 0])
            passages[-1][1] = cue.end() + self.reach
        return passages

    def _winners(self, block: bytes) -> Iterator[tuple[_CompiledTemplate, int]]:
        """Yield candidate templates with their bytes saved, in descending order of bytes saved.

        A candidate must save at least `_WINNING_SHARE` of its maximum possible saving.
        """
        baseline_size = len(self.plain.compress(block))
        savings = [
            (d, baseline_size - len(d.compressor.compress(block)))
            for d in self.dictionaries
        ]
        ranked = sorted(savings, key=lambda entry: -entry[1])
        return (
            (d, saved) for d, saved in ranked if saved >= _WINNING_SHARE * d.full_saving
        )

    def _matches(self, words: tuple[str, ...]) -> list[_TemplateMatch]:
        """Find the best verified match in a block, then recurse on the words to either side."""
        if not self.cues.search(" ".join(words)):
            return []
        confirmed = (
            d.confirm(words, saved)
            for d, saved in self._winners(_encode_words(words, b"-"))
        )
        best = max(filter(None, confirmed), key=lambda match: match.merit, default=None)
        if best is None:
            return []
        right_matches = self.matches(words[best.end :])
        shifted = (
            m._replace(start=m.start + best.end, end=m.end + best.end)
            for m in right_matches
        )
        return [*self.matches(words[: best.start]), best, *shifted]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = CUE_PATTERN,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Detect the license statements in each document.

    Returns one row per input row with `doc_id`, sorted `licenses`, `category` and `findings`.

    Each finding has `start` and `end` (code points, end exclusive), `license`, `category`, the
    `saved_bytes` for its template, and its `differences` from the template as `expected` and
    `found` words. Case, punctuation and line breaks are ignored. `tolerance` is the fraction of
    words that may differ, but license names and versions must match. `wording` is `exact`,
    `reworded`, or `altered` if a word such as "not" was added, was removed or directly precedes the
    statement. The row's `category` is the most restrictive one found, with altered statements
    counting as at least `restricted`. When statements overlap, the most complete match is kept;
    ties are broken by most bytes saved, then by template order.

    Texts that are null, empty or contain no statement get empty lists and a null category. Texts
    are never truncated. Null and duplicate ids are passed through, other columns are ignored, and
    empty input produces empty output.
    """
    if not templates or not all(
        re.search(cues, template.text) for template in templates
    ):
        raise ValueError("there must be templates, and each must hold a cue")
    template_tuples = [tuple(template) for template in templates]
    get_scanner = cache_per_worker(
        documents.sparkSession, _LicenseScanner, template_tuples, cues, tolerance
    )

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_statements(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, cues), texts, None
        ).to_pylist()
        return pa.array(
            [get_scanner().findings(text) if text else [] for text in candidates],
            _FINDINGS_TYPE,
        )

    categories = lit(list(CATEGORIES))
    restriction_levels = transform(
        "findings",
        lambda finding: greatest(
            array_position(categories, finding["category"]),
            when(finding["wording"] == "altered", CATEGORIES.index("restricted") + 1),
        ),
    )
    findings = find_statements(make_valid_utf8("text")).alias("findings")
    return documents.select("doc_id", findings).select(
        "doc_id",
        sort_array(array_distinct("findings.license")).alias("licenses"),
        get(categories, (array_max(restriction_levels) - 1).cast("int")).alias(
            "category"
        ),
        "findings",
    )
