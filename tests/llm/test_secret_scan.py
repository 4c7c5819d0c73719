"""Test secret scanning against Python's regular expressions. All credentials here are fake."""

import hashlib
import random
import re
from collections import Counter

from keycadence.llm import queries, secret_scan
from keycadence.llm.secret_scan import OwnershipConfig, find_secrets, redact_secrets
from tests.llm.corpus import documents, edge_case_texts, write_corpus
from tests.support import collect_records, values

FAKE_HEX_SECRET = "0f3a9c71d2e84b56a7c0"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP7Q2ZX9KV41"
FAKE_TOKEN = "madeUp_7Qm2Zx9KvT41pLs8Rb"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_spans(text: str) -> list[str]:
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def make_fuzz_texts() -> list[str | None]:
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_KEY",
        "paſſwd",
        "secret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += [
        "AKIA",
        "abc123",
        "token=",
        FAKE_HEX_SECRET,
        FAKE_ACCESS_KEY,
        FAKE_TOKEN,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    return [
        *texts,
        *edge_case_texts(),
        f"😀 {FAKE_HEX_SECRET} " * 5000,
        f"token=secret: {'x' * 14}",
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    texts = make_fuzz_texts()
    folder = write_corpus(tmp_path, documents=list(enumerate(texts)))
    records = collect_records(queries.secret_ownership(spark, folder))
    assert len(records) == len(texts)
    for row in records:
        spans = reference_spans(texts[row["doc_id"]] or "")
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [
            s for s in row["spans"].split(",") if s and not s.startswith("owned")
        ] == spans
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_assignment_span_starts_at_the_key_name(spark, tmp_path):
    texts = [
        f'😀 Token = "{FAKE_HEX_SECRET}"',
        f"{FAKE_HEX_SECRET}api_key:{FAKE_ACCESS_KEY}",
        f"{FAKE_ACCESS_KEY}TOKEN={FAKE_HEX_SECRET}",
    ]
    folder = write_corpus(tmp_path, documents=list(enumerate(texts)))
    assert values(queries.secret_ownership(spark, folder), "doc_id", "spans") == [
        (0, "assign:2:31,hex:11:31"),
        (1, "hex:0:21,assign:20:48,access:28:48"),
        (2, "access:0:25,assign:20:46,hex:26:46"),
    ]
    first_doc_df = find_secrets(
        queries.read_table(spark, folder, "documents").where("doc_id = 0")
    )
    assert values(
        first_doc_df.selectExpr("inline(findings)"),
        "kind",
        "match_start",
        "start",
        "end",
    ) == [
        ("assign", 2, 11, 31),
        ("hex", 11, 11, 31),
    ]


def test_ownership_separates_examples_from_live_credentials(spark):
    shared_token = FAKE_TOKEN[::-1]
    rows = [
        (n, f"{FAKE_ACCESS_KEY} {shared_token}", f"repo{n % 2}", f"owner{n % 3}")
        for n in range(30)
    ]
    rows += [
        (n, f"{FAKE_HEX_SECRET} {FAKE_TOKEN}", f"repo{n % 6}", None)
        for n in range(30, 60)
    ]
    rows += [(None, "password = changeme12345")] * 2
    result_df = find_secrets(documents(spark, rows), OwnershipConfig(repository="lang"))
    findings_df = result_df.selectExpr("inline(findings)")
    assert result_df.count() == len(rows)
    assert set(
        values(findings_df, "kind", "verdict", "n_owners", "n_repositories")
    ) == {
        ("access", "example", 3, 6),
        ("hex", "live", 1, 6),
        ("owned", "live", 1, 6),
        ("assign", "placeholder", 1, 1),
    }


def test_redaction_masks_merged_spans_and_preserves_other_text(spark):
    padding = "é😀" * 700
    redactions = {
        f'a token = "{FAKE_HEX_SECRET}" b {FAKE_ACCESS_KEY}': 'a token = "<SECRET>" b <SECRET>',
        f"{padding} {FAKE_HEX_SECRET} {padding}\n{FAKE_TOKEN} {padding}": f"{padding} <SECRET> {padding}\n<SECRET> {padding}",
        "secret: your_key_goes_here!": "secret: <PLACEHOLDER>!",
        "token = short": "token = short",
        **{text: text for text in edge_case_texts()},
    }
    rows = [
        (n % 3 or None, text, None, None, len(text or ""))
        for n, text in enumerate(redactions)
    ]
    input_df = documents(spark, rows + rows[:1])
    redacted_df = redact_secrets(input_df)
    expected = [
        (row[0], redactions[row[1]], len(redactions[row[1]] or ""))
        for row in rows + rows[:1]
    ]
    assert redacted_df.dtypes == input_df.dtypes
    assert Counter(values(redacted_df, "doc_id", "text", "n_chars")) == Counter(
        expected
    )


def test_redaction_runs_entirely_in_the_jvm(spark, odd_folder, monkeypatch):
    captured_dfs = []
    original_staged = secret_scan.staged
    monkeypatch.setattr(
        secret_scan, "staged", lambda df: captured_dfs.append(df) or original_staged(df)
    )
    captured_dfs.append(
        redact_secrets(queries.read_table(spark, odd_folder, "documents"))
    )
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans)
