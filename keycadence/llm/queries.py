"""One query per corpus operator, each taking a SparkSession and a folder of input tables.

The folder contains `documents`, `benchmark` and `embeddings` as `<name>.parquet`. When an operator
returns texts, spans or ids, its query summarises them as counts and hashes.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    equal_null,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from keycadence.llm.decontamination import find_contamination
from keycadence.llm.embedding_dedup import cluster_embeddings
from keycadence.llm.jaccard import cluster_near_duplicates
from keycadence.llm.language import identify_languages, train_language_model
from keycadence.llm.licenses import scan_licenses
from keycadence.llm.pieces import encode_pieces
from keycadence.llm.repeats import remove_repeats
from keycadence.llm.secret_scan import BASE_RULES, GENERIC_TOKEN_RULE, find_secrets
from keycadence.llm.sharding import assign_shards, compute_shard_id
from keycadence.llm.token_files import read_token_files, write_token_files
from keycadence.workspace import scratch_folder

SHARDS = 16
FOLDS = 5
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def secret_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's secrets by kind and verdict; list full matches as `kind:start:end`."""

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return size(matching).cast("bigint").alias(f"n_{value}")

    def to_sortable_span(finding: Column) -> Column:
        label = concat_ws(":", finding["kind"], finding["match_start"], finding["end"])
        return struct(finding["match_start"], finding["rank"], label.alias("label"))

    def format_spans(findings: Column | str) -> Column:
        return array_join(
            sort_array(transform(findings, to_sortable_span))["label"], ","
        )

    base_findings = F.filter(
        "findings", lambda finding: finding["kind"] != GENERIC_TOKEN_RULE.kind
    )
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_findings("kind", rule.kind) for rule in BASE_RULES),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        count_findings("kind", GENERIC_TOKEN_RULE.kind),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        *("doc_id", "n_words", "n_hit"),
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` fold (20%) from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = equal_null(crc32(col("doc_id").cast("string")) % FOLDS, lit(0))
    predictions_df = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "entropy"
    )


def jump_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count grew by one."""
    text = coalesce("text", lit(""))
    summary_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(summary_df, SHARDS)
    return sharded_df.withColumn(
        "grown_shard", compute_shard_id(sharded_df, "doc_id", SHARDS + 1)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier text, and hash the rest."""
    text = coalesce("text", lit(""))
    normalized_text = trim(
        regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def range_coded_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files, read them back, and summarise each document."""
    path = f"{scratch_folder(spark, 'tokens')}/files"
    write_token_files(
        read_table(spark, folder, "documents"), path, tokenizer_file(BYTE_TOKENIZER)
    )
    documents = read_token_files(spark, path)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return scan_licenses(read_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded_df = encode_pieces(
        read_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL)
    )
    n_pieces = size("ids").cast("bigint").alias("n_pieces")
    return encoded_df.select("doc_id", n_pieces, "ids", "round_trip")


QUERIES = (
    secret_ownership,
    benchmark_contamination,
    jaccard_classes,
    language_predictions,
    jump_shards,
    repeated_passages,
    range_coded_tokens,
    license_statements,
    embedding_duplicates,
    sentence_pieces,
)
