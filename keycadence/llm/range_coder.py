"""An adaptive context-mixing range coder for blocks of token ids.

Three predictions are mixed for each id: the frequencies of the ids so far (order 0), the id that
usually follows the previous one (order 1), and the id that usually follows the previous two (order
2). The weights are learned from each prediction's hit rate at its current confidence level.

A block is split into lanes that share one model and are coded in lockstep, each with its own range
coder, so every step is a few array operations. All arithmetic is in integers. A block starts from
an empty model and has the following little-endian layout:

    "KCR1" | id count, lane count, alphabet size, id crc32 | words per lane | words | block crc32
"""

import struct
import zlib

import numpy as np

from keycadence.llm.arrays import lengths_to_offsets

MAX_ID = 2**19 - 1

_MAGIC = b"KCR1"
_HEADER = "<4sIIII"
_LANE_IDS = 1024
_SLOT_BITS, _WEIGHT_BITS, _PAIR_BITS = 20, 8, 18
_PROBABILITY_BITS = _SLOT_BITS + _WEIGHT_BITS
_FULL_RANGE, _LEAST_RANGE = 2**63, 2**31
_NUM_CONTEXTS = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails its magic number or checksum validation."""


def _quantize_frequencies(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale counts to positive integer frequencies that sum to at most `total`."""
    return (counts * (total - len(counts)) // counts.sum(axis=0) + 1).astype(np.int32)


def _where_negative(signs: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return `values` where the int32 `signs` are negative, else 0. Much faster than `np.where`."""
    return (signs >> 31) & values


class _MixtureModel:
    """Adaptive mixture model that predicts the next id of every lane.

    An id's interval is its order-0 share, widened by the weight of each prediction that matches
    it. Each prediction has a two-bit saturating confidence counter (`trust`), incremented on a hit
    and decremented on a miss. A miss at zero confidence replaces the prediction.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self.counts = np.zeros(alphabet_size, np.int64)
        self.outcomes = np.ones(4 * _NUM_CONTEXTS, np.int64)
        self.followers = np.zeros(alphabet_size + 2**_PAIR_BITS, np.int32)
        self.contexts = np.zeros((2, num_lanes), np.int64)
        self.recent, self.steps = [], 0
        self._refresh()
        self._predict()

    def take_in(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's interval start and size, and update the model for the next step."""
        hits = (self.guesses == ids).astype(np.int32)
        lower_bonuses = _where_negative(self.guesses - ids, self.bonuses)
        hit_bonuses = self.bonuses * hits
        indices = ids.astype(np.intp)
        starts = (
            self.scales * self.starts.take(indices)
            + lower_bonuses[0]
            + lower_bonuses[1]
        )
        sizes = self.scales * self.sizes.take(indices) + hit_bonuses[0] + hit_bonuses[1]
        self._learn(ids, hits)
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each point."""
        if self.owners is None:
            ids = np.arange(len(self.sizes), dtype=np.min_scalar_type(len(self.sizes)))
            self.owners = np.repeat(ids, self.sizes)
        offsets = points - self.scales * self.starts.take(self.guesses)
        is_ordered = self.guesses[0] <= self.guesses[1]
        offsets[0] -= self.bonuses[1] * ~is_ordered
        offsets[1] -= self.bonuses[0] * is_ordered
        consumed_bonuses = np.minimum(np.maximum(offsets, 0), self.bonuses)
        slots = (points - consumed_bonuses[0] - consumed_bonuses[1]) // self.scales
        return self.owners.take(slots, mode="clip").astype(np.int32)

    def _learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        confidence = np.minimum(self.trust + hits + hits - 1, 3)
        entries = (self.guesses << 2) + confidence
        entries += _where_negative(confidence, (ids << 2) - entries)
        # When lanes share a context, the last write wins.
        self.followers[self.contexts.ravel()] = entries.ravel()
        outcome = (self.situations << 2) + hits[0] + hits[1] + hits[1]
        self.outcomes += np.bincount(outcome, minlength=len(self.outcomes))

        pair_hash = (self.contexts[0] * 0x9E3779B1 >> 13) + ids
        self.contexts[1] = (pair_hash & (2**_PAIR_BITS - 1)) + len(self.counts)
        self.contexts[0] = ids
        self.recent.append(ids)
        self.steps += 1
        if self.steps.bit_count() == 1:
            self.counts += np.bincount(
                np.concatenate(self.recent), minlength=len(self.counts)
            )
            self.recent.clear()
            self._refresh()

    def _refresh(self) -> None:
        """Rebuild the intervals and weights from the counts. Runs whenever the step count doubles."""
        self.sizes = _quantize_frequencies(64 * self.counts + 1, 2**_SLOT_BITS)
        self.starts = lengths_to_offsets(self.sizes).astype(np.int32)
        self.owners = None
        neither, order1, order2, both = self.outcomes.reshape(_NUM_CONTEXTS, 4).T
        self.weights = _quantize_frequencies(
            np.stack([neither, order1, order2 + both]), 2**_WEIGHT_BITS
        )
        self.weights[1:] <<= _SLOT_BITS

    def _predict(self) -> None:
        entries = self.followers.take(self.contexts)
        self.guesses, self.trust = entries >> 2, entries & 3
        predictions_agree = self.guesses[0] == self.guesses[1]
        self.situations = (
            (self.trust[0] << 3) + (self.trust[1] << 1) + predictions_agree
        )
        weights = self.weights.take(self.situations, axis=1)
        self.scales, self.bonuses = weights[0], weights[1:]


def _encode_lanes(
    ids_by_step: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode all lanes, returning the 32-bit word count per lane and the words in lane order."""
    num_lanes = ids_by_step.shape[1]
    model = _MixtureModel(alphabet_size, num_lanes)
    lows, ranges = np.zeros(num_lanes, np.uint64), np.full(
        num_lanes, _FULL_RANGE, np.uint64
    )
    output = np.zeros((len(ids_by_step) + 2) * num_lanes, np.uint64)
    cursors = np.arange(num_lanes)

    def renormalize(lanes: np.ndarray) -> None:
        lane_lows = lows.take(lanes)
        positions = cursors.take(lanes)
        output[positions], cursors[lanes] = lane_lows >> 31, positions + num_lanes
        lows[lanes] = lane_lows << 33 >> 1
        ranges[lanes] <<= 32

    for ids in ids_by_step:
        starts, sizes = model.take_in(ids)
        ranges >>= _PROBABILITY_BITS
        lows += ranges * starts
        ranges *= sizes
        renormalize(np.flatnonzero(ranges < _LEAST_RANGE))
    for _ in range(2):
        renormalize(np.arange(num_lanes))

    word_counts = cursors // num_lanes
    by_lane = output.reshape(-1, num_lanes)[: word_counts.max()].T
    words = by_lane[np.arange(by_lane.shape[1]) < word_counts[:, None]]
    # The 33rd bit of a word carries into the previous word. A lane's first word never carries.
    while (carries := words >> 32).any():
        words &= 0xFFFFFFFF
        words[:-1] += carries[1:]
    return word_counts, words


def _decode_lanes(
    word_counts: np.ndarray, words: np.ndarray, length: int, alphabet_size: int
) -> np.ndarray:
    """Decode `length` ids per lane. `codes` have one more bit of precision than `ranges`."""
    model = _MixtureModel(alphabet_size, len(word_counts))
    cursors = lengths_to_offsets(word_counts)[:-1] + 2
    codes = words[cursors - 2].astype(np.uint64) << 32 | words[cursors - 1]
    ranges = np.full(len(word_counts), _FULL_RANGE, np.uint64)
    ids_by_step = np.empty((length, len(word_counts)), np.int32)
    for ids in ids_by_step:
        ranges >>= _PROBABILITY_BITS
        units = ranges << 1
        ids[:] = model.id_at((codes // units).astype(np.int32))
        starts, sizes = model.take_in(ids)
        codes -= units * starts
        ranges *= sizes
        refill_lanes = np.flatnonzero(ranges < _LEAST_RANGE)
        positions = cursors.take(refill_lanes)
        codes[refill_lanes], cursors[refill_lanes] = (
            codes.take(refill_lanes) << 32 | words.take(positions),
            positions + 1,
        )
        ranges[refill_lanes] <<= 32
    return ids_by_step.T


def encode(ids: np.ndarray) -> bytes:
    """Encode a possibly empty id array as one block. Raises ValueError for ids outside 0 to `MAX_ID`."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if ids.min(initial=0) < 0 or alphabet_size > MAX_ID + 1:
        raise ValueError(f"ids must lie between 0 and {MAX_ID}")
    num_lanes = len(ids) // _LANE_IDS + 1
    padded = np.zeros(-(-len(ids) // num_lanes) * num_lanes, "<i4")
    padded[: len(ids)] = ids
    word_counts, words = _encode_lanes(
        padded.reshape(num_lanes, -1).T.copy(), alphabet_size
    )
    header = struct.pack(
        _HEADER,
        _MAGIC,
        len(ids),
        num_lanes,
        alphabet_size,
        zlib.crc32(padded[: len(ids)]),
    )
    body = header + word_counts.astype("<u4").tobytes() + words.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode(block: bytes) -> np.ndarray:
    """Decode a block into unsigned ids. Raises `CorruptBlockError` if either checksum fails."""
    body = block[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if not body.startswith(_MAGIC) or zlib.crc32(body) != checksum:
        raise CorruptBlockError("a token block is damaged or cut off")
    _, num_ids, num_lanes, alphabet_size, ids_checksum = struct.unpack_from(
        _HEADER, body
    )
    word_counts, words = np.split(
        np.frombuffer(body, "<u4", offset=struct.calcsize(_HEADER)), [num_lanes]
    )
    ids = (
        _decode_lanes(word_counts, words, -(-num_ids // num_lanes), alphabet_size)
        .ravel()[:num_ids]
        .view("<u4")
    )
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("a token block decodes to other ids than were written")
    return ids
