"""A small test corpus with many edge cases. All text, including credentials, is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keycadence.llm.sql import statement
from tests.support import make_arrow_table, make_df

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK = {"item_id": "bigint", "text": "string"}
EMBEDDINGS = {"vec_id": "bigint", "embedding": "array<double>", "label": "bigint"}

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    """a.b _block _rank _salt block chunks component content cuts document draw findings
group hits ids key matches node owner position prediction rank row shard size slot space start
text_hash vector""".split()
)

_SYLLABLES = {
    "en": "th he in er an re on ed ing sh".split(),
    "de": "sch ung ein ich keit ü ber ß zu pf".split(),
    "el": "κα λο μέ ρα πο τη νι ος".split(),
}


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    def random_word() -> str:
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))

    return " ".join(random_word() for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or duplicate words in `text`."""
    words = text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[random_text(rng, 1)], [], [words[i]] * 2])
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "1234 !?",
        "one",
        "ONE",
        "É é\x00x\xa0y z\x1cq\x85 😀 漢字 　 it's  'll \n\n x <|endoftext|> \n",
        "be " * 300,
        "a b c " * 90,
        "x" * 100_000,
        random_text(rng, 30_000),
    ]


def make_benchmark_rows() -> list[tuple]:
    rng = random.Random(2)
    texts = [
        random_text(rng, size) for size in (40, 25, 11, 10, 9, 6, 3, 12, 12, 12, 12)
    ]
    texts += [texts[0], f"{texts[1]} and more", "Lonely!", None, "", "?!"]
    return list(enumerate(texts))


def make_document_rows() -> list[tuple]:
    """Generate documents with unique, unordered IDs.

    About a third are near-duplicates of a single source text.
    """
    rng = random.Random(3)
    base_text = random_text(rng, 120)
    shared_passage = random_text(rng, 55)
    labeled_texts = [(text, None) for text in edge_case_texts()]
    labeled_texts += [
        (apply_random_edits(rng, base_text, rng.randrange(7)), "en") for _ in range(110)
    ]
    for i in range(130):
        lang = rng.choice(list(_SYLLABLES))
        parts = [random_text(rng, rng.randint(15, 90), lang) for _ in range(2)]
        snippets = [
            shared_passage,
            (rng.choice(make_benchmark_rows())[1] or "").upper(),
            f'token = "{rng.getrandbits(160):040x}"',
            "Released under the MIT License.",
        ]
        parts[1:1] = snippets[i % 8 : i % 8 + 1] if lang == "en" else []
        labeled_texts.append(("\n".join(parts), lang))
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            labeled_texts.append(
                (apply_random_edits(rng, labeled_texts[-1][0], rng.randrange(4)), lang)
            )
    ids = rng.sample(range(-20, 1000), len(labeled_texts))
    return [
        (
            doc_id,
            text,
            lang,
            rng.choice(["hot", "hot", "a", "b", None]),
            text and len(text) or 0,
        )
        for doc_id, (text, lang) in zip(ids, labeled_texts)
    ]


def write_corpus(folder: Path, **rows_by_table: list) -> str:
    """Write the three corpus tables as Parquet. Omitted tables are written empty."""
    schemas = {"documents": DOCUMENTS, "benchmark": BENCHMARK, "embeddings": EMBEDDINGS}
    for name, schema in schemas.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the `DOCUMENTS` schema plus `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(make_df(spark, DOCUMENTS, rows))


def run_reference_sql(folder: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement(query_name)))


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
