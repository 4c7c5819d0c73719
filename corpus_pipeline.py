"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, including any extra ones, and an empty
input produces an empty result. Texts are never truncated. Only `deduplicate` depends on document
IDs or treats duplicate rows differently from unique ones.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from keycadence.llm.decontamination import drop_contaminated
from keycadence.llm.execution import freeing_shuffles
from keycadence.llm.jaccard import drop_near_duplicates
from keycadence.llm.language import filter_by_language, train_language_model
from keycadence.llm.pieces import encode_pieces
from keycadence.llm.queries import PIECE_MODEL, read_table, tokenizer_file
from keycadence.llm.secret_scan import redact_secrets
from keycadence.session import build_session
from keycadence.workspace import scratch_folder, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a labelled language.

    Rows with a null `lang` are excluded from training but are classified like any other row.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Rows with a null ID or empty text are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the `benchmark` table. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and rows without credentials are unchanged."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_pieces`, `ids` and `round_trip`.

    `round_trip` indicates whether the token IDs decode to the original text. Null or empty text
    produces no token IDs.
    """
    encoded_df = encode_pieces(
        docs.select("doc_id", "text"), tokenizer_file(PIECE_MODEL)
    )
    n_pieces = size("ids").cast("bigint").alias("n_pieces")
    return encoded_df.select("doc_id", n_pieces, "ids", "round_trip")


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in shared scratch storage.

    A stage's intermediate files are cleaned up as soon as its result has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = scratch_folder(spark, stage_name)
        with scratch_scope(spark), freeing_shuffles(spark):
            stage_fn(spark, docs, sf_dir).write.mode("append").parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn a folder's documents into training ids.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
