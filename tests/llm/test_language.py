"""Test cross-parsing against a brute-force substring search, and its held-out accuracy."""

import math
import random

import pyarrow as pa
import pytest
from pytest import approx

from keycadence.llm import language, queries
from keycadence.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    make_document_rows,
    documents,
    edge_case_texts,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_records, values


def brute_force_phrases(text: bytes, sample: bytes) -> int:
    num_phrases = 0
    while text:
        match_length = max(
            size for size in range(min(len(text), 80) + 1) if text[:size] in sample
        )
        num_phrases, text = num_phrases + 1, text[max(match_length, 1) :]
    return num_phrases


def test_entropy_matches_brute_force_longest_match_parsing():
    rng = random.Random(1)
    for size in (1, 2, 30, 79):
        sample = "".join(rng.choices("abé", k=size)).encode()[:79]
        texts = [
            "".join(rng.choices("aabbéc", k=rng.randint(1, 900))) for _ in range(20)
        ]
        predictions = language._LanguageClassifier({"xx": sample}).predict(
            pa.array(texts)
        )
        for text, entropy in zip(
            map(str.encode, texts), predictions.field("entropy").to_pylist()
        ):
            chunks = (text[i : i + 512] for i in range(0, len(text), 512))
            num_phrases = (
                sum(brute_force_phrases(chunk, sample) for chunk in chunks) - 0.5
            )
            assert entropy == approx(
                num_phrases * math.log2(len(sample) + 256) / len(text)
            )


def test_predicts_language_of_held_out_documents(spark, corpus_folder):
    labels_df = queries.read_table(spark, corpus_folder, "documents").select(
        "doc_id", "lang"
    )
    records = collect_records(
        queries.language_predictions(spark, corpus_folder).join(labels_df, "doc_id")
    )
    held_out = [row for row in records if row["held_out"] and row["lang"]]
    assert len(records) == labels_df.count() and all(
        0 <= row["score"] <= 1 for row in records
    )
    assert (
        sum(row["lang_pred"] == row["lang"] for row in held_out)
        >= 0.97 * len(held_out)
        > 0
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_folder, tmp_path):
    baseline = queries.language_predictions(spark, odd_folder).toArrow()
    held_out_ids = {row["doc_id"] for row in baseline.to_pylist() if row["held_out"]}
    rows = [
        (n, text, "xx" if n in held_out_ids else lang)
        for n, text, lang, *_ in make_document_rows()
    ]
    folder = write_corpus(tmp_path, documents=rows[::-1])
    assert_same_rows(queries.language_predictions(spark, folder), baseline)


def test_training_sample_is_size_limited_and_deduplicated(spark):
    rng = random.Random(2)
    rows = [(n, random_text(rng, 100), "en") for n in range(300)] + [
        (1, "Copied text", "xx")
    ] * 500
    samples = train_language_model(documents(spark, rows), sample_bytes=4000)
    assert (len(samples["en"]), samples["xx"]) == (2000, b"copied text")
    with pytest.raises(ValueError, match="languages"):
        train_language_model(documents(spark, rows), sample_bytes=100)


def test_handles_ties_texts_without_letters_and_empty_model(spark):
    input_df = documents(spark, [(None, text) for text in edge_case_texts()])
    tied_df = identify_languages(input_df, {"b": b"one be", "a": b"one be"})
    assert (
        values(tied_df, "lang_pred", "score") == [("a", 0.5)] * 7 + [("und", 0.0)] * 4
    )
    assert set(values(identify_languages(input_df, {}), "lang_pred", "entropy")) == {
        ("und", None)
    }
    assert filter_by_language(input_df, {}).count() == 7
    assert filter_by_language(input_df, {"b": b"one be", "a": b"one be"}).isEmpty()


def test_filter_drops_only_texts_in_unknown_languages(spark):
    rng = random.Random(3)
    training_rows = [
        (n, random_text(rng, 80, lang), lang)
        for n in range(20)
        for lang in ("en", "el")
    ]
    # The second text is deliberate gibberish.
    unknown_texts = [
        "漢字の文章です" * 9,
        "".join(rng.choices("bcfjkpqvwxyz", k=300)),
        "12 34",
        "",
        None,
    ]
    input_df = documents(
        spark,
        enumerate(
            [random_text(rng, 3), random_text(rng, 900, "el").upper(), *unknown_texts]
        ),
    )
    samples = train_language_model(documents(spark, training_rows))
    filtered_df = filter_by_language(input_df, samples)
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("cross_parse(")
        == 1
    )
    assert values(filter_by_language(input_df, samples, wanted=["el"]), "doc_id") == [1]
    assert filtered_df.dtypes == input_df.dtypes
    assert values(filtered_df, "doc_id") == [0, 1]
