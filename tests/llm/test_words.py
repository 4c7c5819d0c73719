"""Test the word tokenization, hashing and corpus-wide counting shared by several operators."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keycadence.llm.counting import map_with_counts
from keycadence.llm.execution import iter_slices
from keycadence.llm.words import TokenizedTexts
from tests.llm.corpus import documents, random_text
from tests.support import values

TEXTS = st.lists(st.none() | st.text("ab \n\x00é😀", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_reference_regex(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert tokenized.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert tokenized.strings.to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None, database=None)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    tokenized = TokenizedTexts(pa.array(texts * 2, pa.string()))
    starts = tokenized.window_starts(ngram_size)
    words = tokenized.strings.to_pylist()
    ngrams = [tuple(words[start : start + ngram_size]) for start in starts]
    hashes = tokenized.phrase_hashes(starts, ngram_size).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_slices_cover_all_rows_and_split_after_oversized_row():
    texts = pa.array(["aa", None, "bb", "c" * 50, "", "d"])
    assert list(iter_slices(texts, 5)) == [slice(0, 4), slice(4, 6)]


def test_counts_are_aggregated_across_blocks(spark):
    class WordFeatures:
        def __init__(self, block: pa.Table):
            self.words = TokenizedTexts(block["text"].combine_chunks())
            self.hashes = self.words.hashes()

        def result(self, counts: np.ndarray) -> pa.Table:
            return pa.table({"word": self.words.strings, "count": counts})

    rng = random.Random(1)
    texts = [f"everywhere {random_text(rng, 30)}" for _ in range(200)] + [None, ""]
    input_df = documents(spark, enumerate(texts)).select("doc_id", "text")
    counts_df = map_with_counts(
        input_df, WordFeatures, "word string, count bigint", block_bytes=1000
    )
    words = " ".join(filter(None, texts)).split()
    expected = Counter(words)
    assert values(counts_df, "word", "count") == sorted(
        (word, expected[word]) for word in words
    )
