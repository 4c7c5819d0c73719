"""Readers that load a data folder's input tables with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keycadence import filesystem
from keycadence.schemas import INPUT_TABLES, to_ddl, empty_dataframe
from keycadence.sources.outputs import Reports, ShardedOutput, report_folders
from keycadence.sources.store import Store
from keycadence.sources.uploads import repartition_files
from keycadence.workspace import scratch_folder


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at `path` with the schema of the input table `name`."""
    df = spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(path)
    return repartition_files(df) if name == "history_files" else df


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at `path`, oldest first, with the schema of the table `name`."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, hadoop_path = filesystem.resolve_filesystem(spark, path)
    if fs.isFile(hadoop_path):
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        folder = hadoop_path.getParent().toString()
        file_name = hadoop_path.getName()
        path = f"{filesystem.escape_glob(folder or '.')}/{{{filesystem.escape_glob(file_name)}}}"
    return reader.parquet(path)


def create_scratch_store(spark: SparkSession) -> Store:
    """Return an uninitialized store in scratch space."""
    return Store(spark, scratch_folder(spark, "store"))


def create_scratch_reports(spark: SparkSession) -> Reports[ShardedOutput]:
    """Return outputs for the three reports in scratch space."""
    return report_folders(spark, scratch_folder(spark, "reports"))


@dataclass(frozen=True)
class Tables:
    """A folder that holds each input table as `<name>.parquet`, or the raw tables as a store."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read one of `schemas.INPUT_TABLES`."""
        return read_table(self.spark, self.path(name), name)

    def stream(self, name: str) -> DataFrame:
        """Read one of `schemas.INPUT_TABLES` as a stream."""
        return stream_table(self.spark, self.path(name), name)

    def lessons(self) -> DataFrame:
        """Return one row per stored lesson."""
        return self._store().lessons() if self._is_store() else self.read("lessons_raw")

    def keystats(self) -> DataFrame:
        """Return one row per stored lesson and key."""
        return (
            self._store().keystats() if self._is_store() else self.read("keystats_raw")
        )

    def drills(self) -> DataFrame:
        """Return one row per past key drill, or an empty DataFrame if the table is missing."""
        if filesystem.exists(self.spark, self.path("key_drills")):
            return self.read("key_drills")
        return empty_dataframe(self.spark, INPUT_TABLES["key_drills"])

    def raw(self) -> tuple[DataFrame, DataFrame]:
        """Return the raw lessons and keystats."""
        return self.lessons(), self.keystats()

    def working_copy(self) -> Store:
        """Return a scratch store initialized from the raw tables, for jobs that modify them."""
        scratch_store = create_scratch_store(self.spark)
        if not self._is_store():
            return scratch_store.clone_from(
                self.path("lessons_raw"), self.path("keystats_raw")
            )
        return scratch_store.fill_from(*self.raw())

    def _is_store(self) -> bool:
        return filesystem.exists(self.spark, self._store().lessons_raw.path)

    def _store(self) -> Store:
        return Store(self.spark, self.folder)
