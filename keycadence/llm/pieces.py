"""SentencePiece encoding and decoding, using a prefix-sharing Viterbi search to encode.

Each task sorts its distinct uncached words, which is equivalent to a depth-first traversal of their
trie. A prefix's forward scores do not depend on what follows it, so each trie node is scored once.

For a unigram model, the highest-scoring path is selected. BPE scores are merge ranks and are not
additive. However, a sequence of pieces is the BPE encoding if and only if every adjacent pair,
encoded in isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Disallowing all other transitions leaves a single path, which matches the
SentencePiece library's encoding.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from keycadence.llm.arrays import binary_array, lengths_to_offsets, unpack_binary
from keycadence.llm.execution import cache_per_worker, sliced_udf, struct_array
from keycadence.llm.word_cache import WordCache

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_UNKNOWN_PENALTY = 10
_CACHED_STEPS = 2**18
_SLICE_IDS = 2**20


class PieceModel:
    """A unigram or BPE model whose pieces never cross a word boundary."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        piece_types = model.SentencePiece
        trainer_spec = model.trainer_spec
        self.scores = {
            p.piece: p.score for p in model.pieces if p.type == piece_types.NORMAL
        }
        if (
            trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE)
            or any(
                p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for p in model.pieces
            )
            or any(
                WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
                for piece in self.scores
            )
        ):
            raise ValueError(
                "only unigram and BPE models of plain pieces within words will do"
            )
        self.is_bpe = trainer_spec.model_type == trainer_spec.BPE
        self.library = SentencePieceProcessor(model_proto=model_bytes)
        self.ids = {piece: self.library.piece_to_id(piece) for piece in self.scores}
        self.unknown_id = self.library.unk_id()
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.byte_ids = {
            int(p.piece[1:-1], 16): i
            for i, p in enumerate(model.pieces)
            if p.type == piece_types.BYTE
        }
        self.prefixes = {
            piece[:end] for piece in self.scores for end in range(len(piece) + 1)
        }
        self._advance = lru_cache(_CACHED_STEPS)(self._advance)
        self._gain = lru_cache(_CACHED_STEPS)(self._gain)
        self.cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids. The library is only used to normalise and mark spaces."""
        normalized = [self.library.normalize(text or "") for text in texts.to_pylist()]
        offsets, data = unpack_binary(pa.array(normalized, pa.string()))
        is_marker = np.zeros(len(data), bool)
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_marker[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_word_start = is_marker.copy()
        is_word_start[3:] &= ~is_marker[:-3]
        return self.cache.encode(offsets, data, is_word_start)

    def walk(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's piece ids. The stacks hold the trie path to the most recent word."""
        advance = self._advance
        transition_score = self._gain
        forward_scores = [0.0]
        last_pieces = [""]
        states = [""]
        prev_word = ""
        for word in sorted_words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del (
                forward_scores[prefix_len + 1 :],
                last_pieces[prefix_len + 1 :],
                states[prefix_len + 1 :],
            )
            for character in word[prefix_len:]:
                state, candidates = advance(states[-1] + character)
                best_score, best_piece = -math.inf, character
                for piece, offset in candidates:
                    score = forward_scores[offset] + transition_score(
                        last_pieces[offset], piece
                    )
                    if score > best_score:
                        best_score, best_piece = score, piece
                forward_scores.append(best_score)
                last_pieces.append(best_piece)
                states.append(state)
            yield self._trace_back(last_pieces)
            prev_word = word

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        ids = pa.array(self.walk(words.take(order).to_pylist()), pa.list_(pa.int32()))
        return ids.take(pc.sort_indices(order))

    def _advance(self, tail: str) -> tuple[str, tuple[tuple[str, int], ...]]:
        """Return the longest suffix of `tail` that prefixes a piece, and the pieces ending `tail`."""
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        pieces = [
            suffix for suffix in suffixes if suffix in self.scores or len(suffix) == 1
        ]
        state = next(suffix for suffix in suffixes if suffix in self.prefixes)
        return state, tuple((piece, -len(piece)) for piece in pieces)

    def _gain(self, prev_piece: str, piece: str) -> float:
        if self.is_bpe and self._merged(prev_piece + piece) != [
            *filter(None, [prev_piece]),
            piece,
        ]:
            return -math.inf
        return self.scores.get(piece, self.unknown_score)

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to the characters of two concatenated pieces."""
        parts = list(text)
        while len(parts) > 1:
            pair_scores = [
                self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
            ]
            if (best_score := max(pair_scores)) == -math.inf:
                break
            i = pair_scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _trace_back(self, last_pieces: list[str]) -> list[int]:
        ids, end = [], len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            end -= len(piece)
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids[::-1]


class _PieceDecodeTable:
    """Lookup table from piece id to decoded bytes, with separate entries for the start of a text."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        piece_types = model.SentencePiece
        normalizer = model.normalizer_spec
        dummy_prefix = (
            WORD_BOUNDARY_MARKER
            if normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
            else ""
        )

        def decode_piece(piece, strip_prefix: str) -> bytes:
            if piece.type == piece_types.BYTE:
                return bytes([int(piece.piece[1:-1], 16)])
            if piece.type == piece_types.UNKNOWN:
                return model.trainer_spec.unk_surface.encode()
            if piece.type == piece_types.CONTROL:
                return b""
            return (
                piece.piece.removeprefix(strip_prefix)
                .replace(WORD_BOUNDARY_MARKER, " ")
                .encode()
            )

        self.size = len(model.pieces)
        self.is_silent = np.array(
            [piece.type == piece_types.CONTROL for piece in model.pieces]
        )
        self.unknown_id = [piece.type for piece in model.pieces].index(
            piece_types.UNKNOWN
        )
        self.surfaces = pa.array(
            [
                decode_piece(p, prefix)
                for prefix in ("", dummy_prefix)
                for p in model.pieces
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown_id)
        non_control_indices = np.append(np.flatnonzero(~self.is_silent[ids]), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += self.size
        byte_offsets, data = unpack_binary(self.surfaces.take(ids))
        encoded = binary_array(byte_offsets[offsets], data).to_pylist()
        texts = pa.array(
            [text.decode(errors="replace") for text in encoded], pa.string()
        )
        return pc.if_else(id_lists.is_valid(), texts, None)


def encode_pieces(
    df: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Tokenize the full text in `text_col` and write the piece ids to `ids_col`.

    Also adds `round_trip`, which is true if the ids decode back to the original text. Existing
    columns with either output name are replaced; all other columns are passed through.

    `model_file` is the path to a local SentencePiece model; see `PieceModel`. No control ids are
    added. Unknown characters fall back to byte pieces if the model has them, and to the unknown id
    otherwise. Ties between paths go to the longer last piece. A null text is treated as empty and
    produces no ids. Rows are encoded independently, including duplicates, and empty input produces
    empty output.
    """
    model_bytes = Path(model_file).read_bytes()
    get_model = cache_per_worker(df.sparkSession, PieceModel, model_bytes)
    get_decoder = cache_per_worker(df.sparkSession, _PieceDecodeTable, model_bytes)

    def encode(texts: pa.Array) -> pa.Array:
        id_lists = get_model().encode(texts)
        is_lossless = pc.equal(get_decoder().decode(id_lists), texts.fill_null(""))
        return struct_array(ids=id_lists, round_trip=is_lossless)

    result = sliced_udf(encode, "ids array<int>, round_trip boolean")(
        make_valid_utf8(text_col)
    )
    return df.withColumns({ids_col: result["ids"], "round_trip": result["round_trip"]})


def decode_pieces(
    df: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode the piece ids in `ids_col` into `text_col`, replacing that column if it exists.

    This inverts `encode_pieces` up to the model's normalisation; a literal word boundary marker
    (U+2581) decodes to a space. Control ids are skipped, null or out-of-range ids are treated as
    unknown, and invalid UTF-8 bytes become U+FFFD. An empty array decodes to an empty string, and a
    null array to null.
    """
    get_decoder = cache_per_worker(
        df.sparkSession, _PieceDecodeTable, Path(model_file).read_bytes()
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        return get_decoder().decode(id_lists)

    return df.withColumn(text_col, sliced_udf(decode, "string", _SLICE_IDS)(ids_col))
