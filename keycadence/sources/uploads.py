"""Readers that load uploaded files as the `export_files` and `history_files` tables.

Uploads from multiple users are partitioned into `user_id=<number>` folders. To read a single
user's files, pass `user_id` instead.
"""

from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    shiftrightunsigned,
    substring_index,
    try_validate_utf8,
    unix_micros,
    xxhash64,
)

from keycadence import filesystem, schemas
from keycadence.functions.stamps import timestamp_from_micros
from keycadence.schemas import conform_to_schema
from keycadence.workspace import estimate_scan_bytes

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a small input across all cores.

    File bodies compress well, so a few input splits can contain a lot of parsing work.
    """
    spark = files.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if estimate_scan_bytes(files) >= num_cores * spark._jconf.filesOpenCostInBytes():
        return files
    return files.repartition(num_cores, files.columns[0])


def _to_upload_rows(files: DataFrame, id_column: str, user_id: int | None) -> DataFrame:
    path_user_id = regexp_extract("path", r".*/user_id=(-?\d+)/", 1).try_cast("bigint")
    missing_user_error = raise_error(
        concat(lit("no user_id=<number> folder in "), "path")
    )
    owner_id = (
        coalesce(path_user_id, missing_user_error) if user_id is None else lit(user_id)
    )
    modified_micros = unix_micros("modificationTime")
    return files.select(
        shiftrightunsigned(xxhash64("path", modified_micros, owner_id), 1).alias(
            id_column
        ),
        owner_id.alias("user_id"),
        timestamp_from_micros(modified_micros).alias("uploaded_at"),
        substring_index("path", "/", -1).alias("file_name"),
        # Invalid UTF-8 is unreadable, so map it to an empty body and reject it like an empty file.
        coalesce(try_validate_utf8(col("content").cast("string")), lit("")).alias(
            "body"
        ),
    )


def _load_binary_files(reader, path: str, pattern: str) -> DataFrame:
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
        .load(path)
    )


def _read_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read the files matching `pattern`, including empty ones.

    Spark skips zero-byte files, but an empty upload must be rejected like any other invalid one.
    """
    files = _load_binary_files(spark.read, path, pattern)
    if files.count() == len(files._jdf.inputFiles()):
        return files
    empty_files = [
        {"path": file_path, "ms": modified_ms}
        for file_path, modified_ms in filesystem.find_empty_files(spark, path)
        if fnmatchcase(file_path.rpartition("/")[2], f"[!._]{pattern}")
    ]
    if not empty_files:
        return files
    empty_files_df = spark.createDataFrame(pa.Table.from_pylist(empty_files))
    return files.union(
        empty_files_df.selectExpr("path", "timestamp_millis(ms)", "0L", "binary('')")
    )


def read_export_files(
    spark: SparkSession, path: str, user_id: int | None = None
) -> DataFrame:
    """Read the `*.json` files at or under `path`, using modification time as the upload time."""
    files = _read_files(spark, path, "*.json")
    return conform_to_schema(
        _to_upload_rows(files, "export_id", user_id), schemas.EXPORT_FILES
    )


def stream_export_files(
    spark: SparkSession,
    path: str,
    user_id: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of `read_export_files`. Each upload must have a unique file name.

    Zero-byte files are skipped; they would add no data.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = _load_binary_files(reader, path, "*.json")
    return conform_to_schema(
        _to_upload_rows(files, "export_id", user_id), schemas.EXPORT_FILES
    )


def read_history_files(
    spark: SparkSession, path: str, user_id: int | None = None
) -> DataFrame:
    """Read the `*.csv` files at or under `path`."""
    files = _read_files(spark, path, "*.csv")
    return conform_to_schema(
        _to_upload_rows(files, "file_id", user_id), schemas.HISTORY_FILES
    )
