"""Test the trie-based tokenizer against the SentencePiece library and brute-force segmentation."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from keycadence.llm import queries
from keycadence.llm.pieces import (
    WORD_BOUNDARY_MARKER,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from keycadence.llm.queries import PIECE_MODEL, tokenizer_file
from tests.llm.corpus import documents
from tests.support import collect_records, values

FRAGMENTS = [
    *f" \n\t\x00{WORD_BOUNDARY_MARKER}aeé😀漢ข1.",
    " ",
    "  ",
    "the",
    "ing",
    "aaa",
    "<s>",
    "<0x41>",
    "==",
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(Path(tokenizer_file(PIECE_MODEL)).read_bytes())


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a serialized unigram model from the given piece scores."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.normalizer_spec.name = "identity"
    proto.pieces.add(piece="<unk>", type=proto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    return proto.SerializeToString()


def test_query_matches_sentencepiece_and_round_trips(
    spark, corpus_folder, texts_by_id, model
):
    records = collect_records(queries.sentence_pieces(spark, corpus_folder))
    assert len(records) == len(texts_by_id)
    for row in records:
        assert row["ids"] == model.library.encode(texts_by_id[row["doc_id"]])
        assert row["round_trip"] and row["n_pieces"] == len(row["ids"])


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
@settings(deadline=None, database=None, max_examples=300)
def test_bpe_encoding_matches_sentencepiece(model, texts):
    assert model.encode(pa.array(texts)).to_pylist() == model.library.encode(texts)


def test_unigram_encoding_selects_highest_scoring_segmentation():
    rng = random.Random(1)
    pieces = [
        *"abc",
        WORD_BOUNDARY_MARKER,
        f"{WORD_BOUNDARY_MARKER}a",
        *("".join(rng.choices("abc", k=n)) for n in (2, 3, 4) * 6),
    ]
    scores = {piece: -rng.randint(1, 4000) / 256 for piece in pieces}
    unigram = PieceModel(make_unigram_model(scores))

    def best_score(word: str) -> float:
        prefixes = [piece for piece in scores if word.startswith(piece)]
        return max(
            (scores[piece] + best_score(word[len(piece) :]) for piece in prefixes),
            default=0,
        )

    words = ["".join(rng.choices("abc", k=rng.randint(1, 10))) for _ in range(300)]
    for word, ids in zip(words, unigram.encode(pa.array(words)).to_pylist()):
        assert sum(map(unigram.library.get_score, ids)) == best_score(
            WORD_BOUNDARY_MARKER + word
        )
    texts = ["  a??b  c?", "??"]
    assert unigram.encode(pa.array(texts)).to_pylist() == unigram.library.encode(texts)


def test_each_trie_node_is_scored_once(model, monkeypatch):
    words = ["tea", "team", "teams", "ten", "to"]
    calls = []
    original_advance = model._advance
    monkeypatch.setattr(
        model, "_advance", lambda tail: calls.append(tail) or original_advance(tail)
    )
    list(model.walk(words))
    assert len(calls) == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="within words"):
        PieceModel(make_unigram_model({f"of{WORD_BOUNDARY_MARKER}the": -1.0}))


def test_round_trip_preserves_columns_for_edge_case_rows(spark):
    path = tokenizer_file(PIECE_MODEL)
    input_df = documents(
        spark,
        [
            (None, None),
            (1, ""),
            (2, f" a{WORD_BOUNDARY_MARKER}b"),
            (2, f" a{WORD_BOUNDARY_MARKER}b"),
        ],
    )
    decoded_df = decode_pieces(encode_pieces(input_df, path), path)
    assert decoded_df.columns == [*input_df.columns, "round_trip"]
    assert values(decoded_df.filter("NOT round_trip"), "doc_id") == [2, 2]
    assert values(decoded_df, "doc_id", "text") == [
        (1, ""),
        (2, " a b"),
        (2, " a b"),
        (None, ""),
    ]


def test_decodes_null_special_and_invalid_token_ids(spark, model):
    word_ids = model.library.encode("word")
    lead_byte_id = model.byte_ids[0xE2]
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, -1, None, 10**6],
        [lead_byte_id, *word_ids],
    ]
    input_df = spark.createDataFrame(enumerate(id_lists), "number int, ids array<int>")
    decoded = values(
        decode_pieces(input_df, tokenizer_file(PIECE_MODEL)), "number", "text"
    )
    text_with_unknowns = model.library.decode([*word_ids, 0, 0, 0])
    assert [text for _, text in decoded] == [
        None,
        "",
        "word",
        text_with_unknowns,
        "� word",
    ]
