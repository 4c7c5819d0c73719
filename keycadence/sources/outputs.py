"""Dashboard outputs, stored as plain CSV or Parquet directories and sharded by user.

All rows for a user are sorted and stored in one file. Reading or updating a subset of users touches
only their shards. The shard count is stored in the directory and grows with the data on full writes.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import asc_nulls_last

from keycadence import filesystem, schemas
from keycadence.operators.joins import only, anti_join
from keycadence.schemas import Schema, conform_to_schema, to_ddl, empty_dataframe
from keycadence.sources.shards import (
    shard_id,
    shard_count_for_size,
    get_shards_for_keys,
)
from keycadence.workspace import estimate_scan_bytes

SHARDS_SETTING = "spark.keycadence.shards"

# Spreadsheet-compatible CSV dialect. Spark's defaults would trim the space key's value and escape
# the quote key's value with a backslash.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Unquoted empty fields are always read as null. Setting `nullValue` to a random string prevents
# quoted empty fields, such as the day of an empty timestamp, from also becoming null.
_CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}


@dataclass(frozen=True)
class ShardedOutput:
    """A sharded dataset at `path`, with each user's rows sorted by the `order` columns, nulls last."""

    spark: SparkSession
    path: str
    schema: Schema
    order: Sequence[str]
    file_format: Literal["csv", "parquet"]

    def exists(self) -> bool:
        """Return whether the output directory exists."""
        return filesystem.exists(self.spark, self.path)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those for users in `among`. A missing output is read as empty."""
        if among is None:
            return self._read_shards(None)
        return only(self._read_shards(self._shards_of(among)), among)

    def create(self) -> None:
        """Create an empty output with the schema, unless the directory exists."""
        if not self.exists():
            self._write_empty(0)

    def replace(self, df: DataFrame, changed: DataFrame | None = None) -> None:
        """Overwrite the output with `df`, conformed to the schema.

        If `changed` lists the only users whose rows can differ, only their shards are rewritten,
        unless the shard count changes. Shards are swapped in after all have been written, so a
        failed write leaves the existing data intact and `df` may read from this same output.
        """
        stored_count = self._shard_count()
        initial_count = self.spark.conf.get(
            SHARDS_SETTING, str(self.spark.sparkContext.defaultParallelism)
        )
        num_shards = max(
            stored_count or int(initial_count),
            shard_count_for_size(self.spark, estimate_scan_bytes(df)),
        )
        if num_shards == stored_count:
            self._write_shards(
                df, num_shards, None if changed is None else self._shards_of(changed)
            )
            return
        # Clear the shard count while resharding, since neither the old nor the new value is reliable.
        filesystem.write_text(self.spark, self._count_file())
        self._write_shards(df, num_shards, None)
        filesystem.write_text(self.spark, self._count_file(), str(num_shards))

    def update(self, df: DataFrame, users_df: DataFrame) -> None:
        """Replace all rows for the users in `users_df` with `df`, leaving other users unchanged."""
        shards = self._shards_of(users_df)
        df = anti_join(self._read_shards(shards), users_df).union(
            conform_to_schema(df, self.schema)
        )
        if shards is None:
            self.replace(df)
        else:
            self._write_shards(df, self._shard_count(), shards)

    def _count_file(self) -> str:
        return f"{self.path}/_SHARDS"

    def _shard_count(self) -> int:
        """Return the stored shard count, or 0 if it is unknown."""
        return int(filesystem.read_text(self.spark, self._count_file()) or 0)

    def _shards_of(self, users_df: DataFrame) -> set[int] | None:
        """Return the shards that may contain these users. Here and below, None means all shards."""
        num_shards = self._shard_count()
        return get_shards_for_keys(users_df, num_shards) if num_shards else None

    def _read_shards(self, shards: Collection[int] | None) -> DataFrame:
        paths = (
            [self.path]
            if shards is None
            else [f"{self.path}/shard={n}" for n in shards]
        )
        paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).option(
            "recursiveFileLookup", "true"
        )
        if self.file_format == "csv":
            reader = reader.options(**_CSV_READ_OPTIONS)
        return reader.schema(to_ddl(self.schema)).load(paths)

    def _write_shards(
        self, df: DataFrame, num_shards: int, shards: Collection[int] | None
    ) -> None:
        sharded_df = conform_to_schema(df, self.schema).withColumn(
            "shard", shard_id(num_shards)
        )
        if shards is not None:
            if not shards:
                return
            shard_list_sql = ", ".join(map(str, shards))
            sharded_df = sharded_df.filter(f"shard IN ({shard_list_sql})")
            num_shards = len(shards)
        sort_cols = ["shard", "user_id", *map(asc_nulls_last, self.order)]
        writer = self._writer(
            sharded_df.repartitionById(num_shards, "shard").sortWithinPartitions(
                *sort_cols
            )
        )

        files_before = self._files(shards)
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("shard").save(
            self.path
        )
        files_after = self._files(shards)
        # Dynamic partition overwrite skips shards with no rows, so clear any that still have old files.
        for shard in {
            files_before[path] for path in files_after if path in files_before
        }:
            self._write_empty(shard)
        if shards is None and not files_after:
            self._write_empty(0)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).mode("overwrite")
        return writer.options(**CSV_OPTIONS) if self.file_format == "csv" else writer

    def _write_empty(self, shard: int) -> None:
        self._writer(empty_dataframe(self.spark, self.schema)).save(
            f"{self.path}/shard={shard}"
        )

    def _files(self, shards: Collection[int] | None) -> dict[str, int]:
        patterns = (
            f"shard={shard}/part-*" for shard in (["*"] if shards is None else shards)
        )
        paths = (
            path
            for pattern in patterns
            for path in filesystem.glob_paths(self.spark, self.path, pattern)
        )
        return {path: int(path.split("/")[-2].removeprefix("shard=")) for path in paths}


class Reports[T](NamedTuple):
    """A container with one value per dashboard report, such as its DataFrame or output directory."""

    daily: T
    key: T
    weak: T


def report_folders(spark: SparkSession, location: str) -> Reports[ShardedOutput]:
    """Return the CSV report outputs under `location`, sorted by date, key and rank respectively."""

    def build_csv_output(name: str, schema: Schema, *sort_cols: str) -> ShardedOutput:
        return ShardedOutput(spark, f"{location}/{name}", schema, sort_cols, "csv")

    return Reports(
        daily=build_csv_output("daily_report", schemas.DAILY_REPORT, "date", "day"),
        key=build_csv_output("key_report", schemas.KEY_REPORT, "key"),
        weak=build_csv_output(
            "weak_keys_report", schemas.WEAK_KEYS_REPORT, "weak_rank"
        ),
    )
