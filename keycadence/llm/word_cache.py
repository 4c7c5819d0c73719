"""Tokenize each distinct word once and reuse its token ids for every occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from keycadence.llm.arrays import binary_array, list_array

CAPACITY = 750_000


class WordCache:
    """Cache of token ids for up to `capacity` words. `tokenize` is called on cache misses.

    On overflow, the newest entries are evicted until the cache is three-quarters full. Common
    words tend to appear early, so they stay cached.
    """

    def __init__(
        self, tokenize: Callable[[pa.Array], pa.ListArray], capacity: int = CAPACITY
    ):
        self.tokenize, self.capacity = tokenize, capacity
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, offsets: np.ndarray, data: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text in `data`. `split_mask` marks where words start."""
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if len(boundaries) == 1:
            return list_array(offsets, self.ids.values[:0])
        words = binary_array(boundaries, data).view(pa.string())
        dict_encoded = (
            pa.chunked_array([self.words, words]).dictionary_encode().chunks[-1]
        )
        vocab, ids = dict_encoded.dictionary, self.ids
        if len(vocab) > len(self.words):
            ids = pa.concat_arrays([ids, self.tokenize(vocab[len(self.words) :])])
        cache_size = (
            len(vocab) if len(vocab) <= self.capacity else self.capacity * 3 // 4
        )
        self.words, self.ids = vocab[:cache_size], ids[:cache_size]

        ids_per_word = ids.take(dict_encoded.indices)
        text_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return list_array(text_offsets, ids_per_word.values)
