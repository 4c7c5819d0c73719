"""Vectorized word splitting and hashing for batches of texts, with no Python object per word."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keycadence.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    unpack_binary,
)

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def build_byte_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


NON_SPACE = build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every bit affects all others."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across texts. Null texts have no words.

    A word is a maximal run of `word_bytes`. Text `i` contains the words from `offsets[i]` up to
    `offsets[i + 1]`, and word `j` is `data[starts[j]:ends[j]]`.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.text_starts, data = unpack_binary(terminated)
        # Pad the buffer so that any word can be read eight bytes at a time.
        self.data = data.tobytes() + b" " * 8
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word in `positions`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every n-gram of `size` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    @cached_property
    def strings(self) -> pa.StringArray:
        """The words as an Arrow string array."""
        boundaries = np.append(self._edges, len(self.data))
        words_and_separators = binary_array(
            boundaries, np.frombuffer(self.data, np.uint8)
        )
        return words_and_separators.take(2 * np.arange(len(self))).view(pa.string())

    def joined(self, positions: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Join the words at `positions` with single spaces into phrases of the given lengths."""
        return pc.binary_join(
            list_array(lengths_to_offsets(lengths), self.strings.take(positions)), " "
        )

    def hashes(self, positions: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each word in `positions`."""
        starts = self.starts[positions]
        lengths = self.ends[positions] - starts
        hashes = self._hash_eight_bytes(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            extra_chunks = (lengths[long_idx] - 1) // 8
            word_idx = np.repeat(long_idx, extra_chunks)
            offset = 8 * concat_ranges(1, extra_chunks)
            chunk_hashes = self._hash_eight_bytes(
                starts[word_idx] + offset, lengths[word_idx] - offset
            )
            hashes[long_idx] += np.add.reduceat(
                chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
            )
        return hashes

    def phrase_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each phrase, at a cost independent of its length."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_GOLDEN, pow(_GOLDEN, -1, 2**64))
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes() * powers, out=prefix_sums[1:])
        return scramble(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def _hash_eight_bytes(
        self, starts: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        """Hash up to eight bytes of each word, together with its `remaining` byte count."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        remaining = remaining.astype(np.uint64)
        mask = np.uint64(2**64 - 1) >> (64 - 8 * np.minimum(remaining, 8))
        return scramble((uint64_view[starts] & mask) + remaining * _GOLDEN)
