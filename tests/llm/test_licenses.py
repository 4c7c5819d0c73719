"""Test license detection on injected statements, and template ranking against exhaustive search."""

import random
import textwrap

import pytest

from keycadence.llm import licenses, queries
from keycadence.llm.license_templates import CUE_PATTERN, TEMPLATES, LicenseTemplate
from keycadence.llm.licenses import scan_licenses
from tests.llm.corpus import documents, edge_case_texts, random_text
from tests.support import collect_records, values

LICENSE_STATEMENTS = {
    "All rights reserved.": "LicenseRef-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}
MIT = next(
    template.text for template in TEMPLATES if "hereby granted, free" in template.text
)


def make_scanner() -> licenses._LicenseScanner:
    return licenses._LicenseScanner(TEMPLATES, CUE_PATTERN, licenses.TOLERANCE)


def summarize_findings(text: str) -> list[tuple]:
    return [
        (finding["license"], finding["wording"])
        for finding in make_scanner().findings(text)
    ]


def test_query_finds_all_verbatim_statements_without_false_positives(
    spark, corpus_folder, texts_by_id
):
    records = collect_records(queries.license_statements(spark, corpus_folder))
    assert len(records) == len(texts_by_id) and any(row["licenses"] for row in records)
    for row in records:
        text = texts_by_id[row["doc_id"]]
        assert {
            name for line, name in LICENSE_STATEMENTS.items() if line in text
        } <= set(row["licenses"])
        assert (
            "licen" in text.lower() or "reserved" in text.lower() or not row["licenses"]
        )


@pytest.mark.parametrize("number", range(len(TEMPLATES)))
def test_each_template_is_distinguished_from_similar_templates(number):
    rng = random.Random(number)
    template = TEMPLATES[number]
    comment = textwrap.indent(textwrap.fill(template.text.upper(), 50), " * ")
    prefix = f"😀 {random_text(rng, 200)}\n"
    (finding,) = make_scanner().findings(f"{prefix}{comment}\n{random_text(rng, 200)}")
    assert (finding["license"], finding["wording"]) == (template.license, "exact")
    assert finding["start"] == len(prefix) + 3 and finding["saved_bytes"] > 0


def test_word_diff_classifies_near_matches():
    assert (
        summarize_findings("Licensed under the GNU General Public License, version 4")
        == []
    )
    assert (
        summarize_findings(
            "Licensed under the Acme License. Bring your driving licence."
        )
        == []
    )
    assert summarize_findings(MIT.replace("any person", "anybody")) == [
        ("MIT", "reworded")
    ]
    (finding,) = make_scanner().findings(MIT.replace("and/or sell", "but not sell"))
    assert finding["wording"] == "altered"
    assert finding["differences"] == [{"expected": "and or", "found": "but not"}]


@pytest.mark.parametrize("denial", ["not", "NEVER", "no longer", "isn't", "cannot be"])
@pytest.mark.parametrize("verb", ["licensed", "released"])
def test_negated_statement_is_marked_altered(denial, verb):
    (finding,) = make_scanner().findings(f"This {denial} {verb} under the MIT License.")
    assert (finding["license"], finding["wording"], finding["start"]) == (
        "MIT",
        "altered",
        5,
    )
    assert finding["differences"][0] == {"expected": "", "found": denial.lower()}


@pytest.mark.parametrize("before", ["Like it or not. ", "why not\n", "Tie a knot "])
def test_unrelated_negation_is_ignored(before):
    assert summarize_findings(f"{before}Licensed under the MIT License") == [
        ("MIT", "exact")
    ]


def test_template_ranking_matches_exhaustive_search(monkeypatch):
    rng = random.Random(1)
    lines = [
        *LICENSE_STATEMENTS,
        MIT,
        "no license here",
        *(random_text(rng, size) for size in (2, 9, 40)),
    ]
    texts = ["\n".join(rng.choices(lines, k=size)) for size in (1, 2, 3, 5, 8, 30)]
    ranked_findings = [summarize_findings(text) for text in texts]
    assert len(ranked_findings[-1]) == sum(
        texts[-1].count(line) for line in (*LICENSE_STATEMENTS, MIT)
    )
    monkeypatch.setattr(licenses, "_WINNING_SHARE", -100)
    assert ranked_findings == [summarize_findings(text) for text in texts]


def test_category_is_most_restrictive_match_or_null(spark):
    mixed_text = "Released under the MIT License. All rights reserved."
    texts = [
        mixed_text,
        mixed_text,
        "x " * 200_000 + MIT.replace("to use", "not to use"),
        *edge_case_texts(),
    ]
    result_df = scan_licenses(documents(spark, [(None, text) for text in texts]))
    assert values(result_df, "category") == [
        "reserved",
        "reserved",
        "restricted",
        *[None] * 11,
    ]


def test_custom_templates_require_matching_cue_pattern(spark):
    templates = [
        LicenseTemplate(
            "Internal", "reserved", "Strictly confidential, for staff alone"
        )
    ]
    input_df = documents(spark, [(1, "Memo. STRICTLY CONFIDENTIAL: for staff alone!")])
    assert values(
        scan_licenses(input_df, templates, "(?i)confidential"), "licenses"
    ) == [["Internal"]]
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(input_df, templates)
