"""Detect credentials in text and classify them by how widely they appear in the corpus.

A key that appears under many owners is a copied example. A high-entropy key confined to its owner
may well be live. Only built-in Spark SQL functions are used, and after the first staged table,
candidates are compared across documents by hash only.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    expr,
    floor,
    greatest,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from keycadence.llm.execution import rewrite_texts, staged
from keycadence.operators.joins import salted_join
from keycadence.operators.projection import with_columns_no_pushdown


class SecretRule(NamedTuple):
    """A regex rule for detecting candidate secrets.

    The candidate is capture group `group`, which must end the match and have at least `shortest`
    characters. `hint` is a cheaper prefilter pattern that any text with a candidate must match.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0
    hint: str | None = None

    def applies(self) -> Column:
        """Return whether `text` contains a match, or null for a null text."""
        matches = col("text").rlike(self.pattern)
        return col("text").rlike(self.hint) & matches if self.hint else matches


# Candidates from these rules are always reported.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        shortest=12,
        hint="[:=]",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Long mixed-case alphanumeric tokens are reported only if they are classified as live.
GENERIC_TOKEN_RULE = SecretRule("owned", r"[A-Za-z0-9_+-]{20,}", hint="[0-9]")
RULES = (*BASE_RULES, GENERIC_TOKEN_RULE)

MASKS = {"live": "<SECRET>", "example": "<EXAMPLE>", "placeholder": "<PLACEHOLDER>"}

_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|xxxx"
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class OwnershipConfig:
    """Provenance columns and thresholds used to classify candidates.

    A candidate is an `example` if it appears under at least `example_owners` owners and
    `example_repositories` repositories. Otherwise it is `live` if it has at least `live_entropy`
    bits per character and no word such as "changeme", and a `placeholder` if not. Repositories are
    scoped to their owner; by default each document is its own repository. Null counts as a
    distinct owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5
    live_entropy: float = 2.5


def _matches(rank: int, rule: SecretRule) -> Column:
    """Return each match in `text` with its `width` and `gap` from the previous one, in characters."""

    def build_extent(match: Column, gap: Column) -> Column:
        extent = struct(length(gap).alias("gap"), length(match).alias("width"))
        return when(match.isNotNull(), extent)

    pattern = lit(rule.pattern)
    extents = zip_with(
        regexp_extract_all("text", pattern, 0), split("text", pattern), build_extent
    )
    matches = zip_with(
        regexp_extract_all("text", pattern, rule.group),
        array_compact(extents),
        lambda value, extent: struct(
            lit(rank).alias("rank"),
            value.alias("value"),
            *(extent[name].alias(name) for name in ("gap", "width")),
        ),
    )
    return when(rule.applies(), matches).otherwise(array())


def _scan(
    documents: DataFrame, ownership: OwnershipConfig, payload: Column
) -> DataFrame:
    """Scan the texts once and stage each row with a unique id and its matches."""
    return staged(
        documents.select(
            payload,
            monotonically_increasing_id().alias("row"),
            col(ownership.owner).alias("owner"),
            col(ownership.repository).alias("repository"),
            concat(*(_matches(rank, rule) for rank, rule in enumerate(RULES))).alias(
                "matches"
            ),
        )
    )


def _shannon_entropy(value: Column) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return acc - probability * log2(probability)

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)


def _preceding_spans_window() -> Window:
    document_window = Window.partitionBy("row").orderBy("start", "rank")
    return document_window.rowsBetween(Window.unboundedPreceding, -1)


def _extract_candidates(scanned: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per candidate with its span and hash. Windows are partitioned by document."""
    value = col("value")
    is_base_rule = col("rank") < len(BASE_RULES)
    matches = (
        scanned.select(
            "row", "owner", "repository", posexplode("matches").alias("number", "m")
        )
        .select("row", "owner", "repository", "number", "m.*")
        .repartition("row")
    )
    rule_window = Window.partitionBy("row", "rank").orderBy("number")
    has_mixed_chars = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    spans = (
        matches.withColumn("end", F.sum(col("gap") + col("width")).over(rule_window))
        .withColumn("match_start", col("end") - col("width"))
        .withColumn("start", col("end") - length(value))
        .filter(length(value) >= lit([rule.shortest for rule in RULES])[col("rank")])
        .filter(is_base_rule | has_mixed_chars)
        .withColumn("covered", zeroifnull(F.max("end").over(_preceding_spans_window())))
        .filter(is_base_rule | (col("end") > col("covered")))
    )
    looks_random = (_shannon_entropy(value) >= ownership.live_entropy) & ~value.rlike(
        _PLACEHOLDER_PATTERN
    )
    return spans.select(
        *("row", "owner", "repository", "rank", "match_start", "start", "end"),
        sha2(value, 256).alias("sha256"),
        looks_random.alias("looks_random"),
    )


def _classify_candidates(scanned: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return the reportable candidates with their owner count, repository count and verdict."""
    candidates = staged(_extract_candidates(scanned, ownership))
    ownership_counts = (
        candidates.select("sha256", "owner", "repository")
        .distinct()
        .groupBy("sha256", "owner")
        .count()
        .groupBy("sha256")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    is_example = (col("n_owners") >= ownership.example_owners) & (
        col("n_repositories") >= ownership.example_repositories
    )
    verdict = when(is_example, "example").when(col("looks_random"), "live")
    return (
        salted_join(candidates, ownership_counts, ["sha256"], spread_by="row")
        .withColumn("verdict", verdict.otherwise("placeholder"))
        .withColumn("kind", lit([rule.kind for rule in RULES])[col("rank")])
        .filter((col("kind") != GENERIC_TOKEN_RULE.kind) | (col("verdict") == "live"))
    )


def find_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return `doc_id` and `findings` per input row, with findings sorted by start, then rule order.

    A finding has `start` and `end` (code points, end exclusive), the `rank` and `kind` of its
    rule, a `verdict`, the `sha256` of the secret, and the `n_owners` and `n_repositories` it
    appears under. The full regex match begins at `match_start`: for an assignment this points to
    the name, while `start` points to the value. Matches of one rule never overlap; matches of
    different rules may.

    Null or empty texts have no findings, and texts are never truncated. Null and duplicate ids are
    passed through; a duplicate row is reported twice but counted once. Other columns are ignored,
    and empty input gives empty output.
    """
    scanned = _scan(documents, ownership, col("doc_id"))
    finding = struct(
        *(
            "start",
            "rank",
            "end",
            "kind",
            "verdict",
            "sha256",
            "n_owners",
            "n_repositories",
        ),
        "match_start",
    )
    findings_by_row = (
        _classify_candidates(scanned, ownership)
        .groupBy("row")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    joined = scanned.join(findings_by_row, "row", "left")
    return joined.select("doc_id", coalesce("findings", array()).alias("findings"))


def _chunked_substring(start: Column, end: Column) -> Column:
    """Return a substring of the text in `chunks`. A plain substring would scan from the beginning."""
    first_chunk = floor(start / _CHUNK_CHARS)
    chunks = F.slice(
        "chunks", first_chunk + 1, floor(end / _CHUNK_CHARS) - first_chunk + 1
    )
    return substring(array_join(chunks, ""), start % _CHUNK_CHARS + 1, end - start)


def redact_secrets(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Replace every finding with the mask for its verdict, preserving all rows and columns.

    Overlapping findings are merged and use the first one's mask, and `n_chars` is recomputed.
    Rows without findings, including null texts, are returned unchanged. Only texts that match a
    rule are staged and shuffled.
    """
    has_match = coalesce(greatest(*(rule.applies() for rule in RULES)), lit(False))
    scanned = _scan(
        documents.filter(has_match), ownership, struct("*").alias("document")
    )

    masks = create_map(*(lit(part) for entry in MASKS.items() for part in entry))
    redaction = struct("covered", "start", masks[col("verdict")].alias("mask"))
    edits = (
        _classify_candidates(scanned, ownership)
        .withColumn("covered", zeroifnull(F.max("end").over(_preceding_spans_window())))
        .groupBy("row")
        .agg(
            sort_array(collect_list(when(expr("start >= covered"), redaction))).alias(
                "cuts"
            ),
            F.max("end").alias("tail"),
        )
    )
    chunks = regexp_extract_all("document.text", lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    segments = transform(
        "cuts",
        lambda c: concat(_chunked_substring(c["covered"], c["start"]), c["mask"]),
    )
    text = concat(
        array_join(segments, ""),
        _chunked_substring(col("tail"), length("document.text")),
    )

    edits = staged(edits)
    redacted = rewrite_texts(
        with_columns_no_pushdown(scanned.join(edits, "row"), chunks=chunks), text
    )
    unchanged = scanned.join(edits, "row", "left_anti").select("document.*")
    return documents.filter(~has_match).union(unchanged).union(redacted)
