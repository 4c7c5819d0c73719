"""Storage for the raw lesson and keystat tables and the metric tables derived from them.

Parquet has no transactions, but a lesson and its keystats must become visible atomically. Each
write is therefore one numbered batch across the raw tables and their logs, with the lessons written
last. A batch is committed once its lessons are. Until then its other parts are invisible to
readers, and the next write reuses the batch number and overwrites them. A store supports only one
writer at a time.
"""

from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, spark_partition_id

from keycadence import filesystem, schemas
from keycadence.operators.joins import bloom_anti_join
from keycadence.schemas import (
    LESSON_KEY,
    TYPIST_KEY,
    TYPIST_DAY_KEY,
    Schema,
    to_ddl,
    empty_dataframe,
)
from keycadence.sources.batches import COMPACT_AFTER, NO_BATCH, BatchTable, BatchKind
from keycadence.sources.outputs import ShardedOutput
from keycadence.workspace import run_concurrently, estimate_scan_bytes

_LOG_SCHEMAS = {
    "import_log": schemas.IMPORT_LOG,
    "merge_log": schemas.MERGE_LOG,
    "quarantined_messages": schemas.LESSON_FEED,
}
_VIEWS_SETTING = "spark.keycadence.viewsOf"
_LAST_ID_FILE = "_LAST_ID"
_DELETION_MARKER = "_ERASING"


class Store:
    """The raw, metric and state tables stored under one location.

    `lessons_raw`, `keystats_raw`, `daily_metrics` and `key_metrics` are the four public tables.
    `daily_state` and `key_state` hold the full reports, `stamp_state` the per-lesson totals and
    `mark_state` each user's high-water mark. State tables are versioned by the raw batch they
    include.
    """

    def __init__(self, spark: SparkSession, location: str):
        def raw_table(name: str, schema: Schema) -> BatchTable:
            return BatchTable(
                spark, f"{location}/{name}", schema, LESSON_KEY, COMPACT_AFTER
            )

        def sharded_table(
            name: str, schema: Schema, key=(), shard_by=TYPIST_KEY
        ) -> BatchTable:
            return BatchTable(
                spark, f"{location}/{name}", schema, key, COMPACT_AFTER, shard_by
            )

        def output_table(name: str, schema: Schema, sort_column: str) -> ShardedOutput:
            return ShardedOutput(
                spark, f"{location}/{name}", schema, [sort_column], "parquet"
            )

        self.spark = spark
        self.location = location
        self.lessons_raw = raw_table("lessons_raw", schemas.LESSONS_RAW)
        self.keystats_raw = raw_table("keystats_raw", schemas.KEYSTATS_RAW)
        self.daily_metrics = output_table(
            "daily_metrics", schemas.DAILY_METRICS, "date"
        )
        self.key_metrics = output_table("key_metrics", schemas.KEY_METRICS, "key")
        self.daily_state = sharded_table(
            "daily_state", schemas.DAILY_REPORT, TYPIST_DAY_KEY
        )
        self.key_state = sharded_table("key_state", schemas.KEY_STATE, TYPIST_KEY)
        self.stamp_state = sharded_table(
            "stamp_state", schemas.STAMP_TOTALS, LESSON_KEY, TYPIST_DAY_KEY
        )
        self.mark_state = sharded_table(
            "mark_state", schemas.HIGH_WATER_MARKS, TYPIST_KEY
        )
        self._logs = {
            name: sharded_table(name, schema) for name, schema in _LOG_SCHEMAS.items()
        }

    def create(self) -> Self:
        """Create any of the four public tables that are missing. Existing tables keep their rows."""
        tables = (
            self.lessons_raw,
            self.keystats_raw,
            self.daily_metrics,
            self.key_metrics,
        )
        run_concurrently(self.spark, *(table.create for table in tables))
        return self

    def clone_from(self, lessons_path: str, keystats_path: str) -> Self:
        """Initialize a new store as a shallow clone of two raw Parquet tables.

        No data is copied: the source tables are read in place and never modified, and all later
        writes go to this store. The source tables must not change while the clone is in use.
        """
        if self.lessons_raw.batches():
            raise FileExistsError(f"the store at {self.location} is already in use")
        self.keystats_raw.link(keystats_path)
        self.lessons_raw.link(lessons_path)
        return self._finish_copy()

    def fill_from(self, lessons: DataFrame, keystats: DataFrame) -> Self:
        """Copy two raw tables into a store that has never been written to, preserving their ids."""
        batches = self.lessons_raw.batches()
        if batches not in ({}, {0: BatchKind.FULL}):
            raise FileExistsError(f"the store at {self.location} is already in use")
        self.keystats_raw.append(keystats, len(batches))
        self.lessons_raw.append(lessons, len(batches))
        return self._finish_copy()

    def version(self) -> int:
        """Return the number of the latest committed batch."""
        if self._half_compacted():
            raise RuntimeError(
                f"compaction of {self.location} was stopped; compact it again"
            )
        version = self.lessons_raw.last_batch()
        if version == NO_BATCH:
            raise FileNotFoundError(
                f"there is no store at {self.location}; create it first"
            )
        return version

    def lessons(self) -> DataFrame:
        """Return a snapshot of the current lessons, unaffected by the next write."""
        return self.lessons_raw.read(self.version())

    def keystats(self) -> DataFrame:
        """Return a snapshot of the current keystats, unaffected by the next write."""
        return self.keystats_raw.read(self.version())

    def log(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read `import_log`, `merge_log` or `quarantined_messages`; `among` filters by user."""
        return self._logs[name].read(self.version(), among)

    def register_views(self) -> Self:
        """Register `lessons_raw` and `keystats_raw` as temporary views in this session.

        The views are refreshed after every write this session makes to the store. Register them
        again to pick up writes from another application.
        """
        self.lessons().createOrReplaceTempView("lessons_raw")
        self.keystats().createOrReplaceTempView("keystats_raw")
        self.spark.conf.set(_VIEWS_SETTING, self.location)
        return self

    def written_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the lessons and keystats written after `version` that are still current."""
        current_version = self.version()
        tables = (self.lessons_raw, self.keystats_raw)
        return tuple(table.written_since(version, current_version) for table in tables)

    def touched_since(self, version: int) -> DataFrame:
        """Return the user and timestamp of each raw row written after `version`, with duplicates."""
        lessons, keystats = (
            df.select(*LESSON_KEY) for df in self.written_since(version)
        )
        return lessons.union(keystats)

    def batches_since(self, table: BatchTable, version: int) -> dict[int, BatchKind]:
        """Return the committed batches of a raw table that are newer than `version`."""
        return {
            n: kind for n, kind in table.batches(self.version()).items() if n > version
        }

    def describe(self) -> DataFrame:
        """Return the on-disk column names and types and the `row_count` of each public table."""

        def describe_table(name: str, path: str, df: DataFrame) -> DataFrame:
            dtypes = self.spark.read.parquet(path).drop("id", "shard", "_origin").dtypes
            map_args = ", ".join(f"'{column}', '{dtype}'" for column, dtype in dtypes)
            return df.agg(count("*").alias("row_count")).selectExpr(
                f"'{name}' AS table_name",
                f"explode(map({map_args})) AS (column_name, data_type)",
                "row_count",
            )

        tables = (
            ("lessons_raw", self.lessons_raw.first_files(), self.lessons()),
            ("keystats_raw", self.keystats_raw.first_files(), self.keystats()),
            ("daily_metrics", self.daily_metrics.path, self.daily_metrics.read()),
            ("key_metrics", self.key_metrics.path, self.key_metrics.read()),
        )
        return reduce(DataFrame.union, (describe_table(*table) for table in tables))

    def append(
        self, lessons: DataFrame, keystats: DataFrame, **logs: DataFrame
    ) -> None:
        """Atomically append lessons, keystats and log entries. Raw rows are assigned new ids."""
        self._commit(lessons, keystats, logs, replacing=None)

    def upsert(
        self, lessons: DataFrame, keystats: DataFrame, **logs: DataFrame
    ) -> None:
        """Like `append`, but replace rows in both tables that match a lesson's user and timestamp."""
        self._commit(lessons, keystats, logs, replacing=lessons.select(*LESSON_KEY))

    def compact(self, erasing: DataFrame | None = None) -> None:
        """Rewrite the raw tables and their logs as a single batch containing only current rows.

        This reclaims the space of replaced rows and makes a shallow clone independent of its
        source. Users in `erasing` are deleted. The new tables are staged alongside the old ones
        first, so an interruption loses no data: reads fail until compaction is run again.
        """
        self._finish_compaction()
        version = self.version()
        tables = {
            name: table for name, table in self._compacted().items() if table.batches()
        }

        def stage_table(name: str, table: BatchTable) -> None:
            df = table.read(version)
            staging_path = self._compaction_path(name)
            if erasing is not None:
                df = bloom_anti_join(df, erasing, TYPIST_KEY)
            df.write.mode("overwrite").parquet(staging_path)
            if "id" in table.schema:
                last_id = str(_get_max_id(table, version))
                filesystem.write_text(
                    self.spark, f"{staging_path}/{_LAST_ID_FILE}", last_id
                )

        run_concurrently(
            self.spark, *(partial(stage_table, *entry) for entry in tables.items())
        )
        manifest = " ".join([str(version + 1), *tables])
        filesystem.write_text(self.spark, self._compaction_path("_PENDING"), manifest)
        self._finish_compaction()
        for name in tables:
            filesystem.remove(self.spark, self._compaction_path(name))
        self._refresh_views()

    def set_erasing(self, erasing: bool) -> None:
        """Set or clear the deletion marker. While set, totals may omit the users being deleted."""
        filesystem.write_text(
            self.spark, f"{self.location}/{_DELETION_MARKER}", "yes" if erasing else ""
        )

    def is_erasing(self) -> bool:
        """Return whether a user deletion has started but not finished."""
        return bool(
            filesystem.read_text(self.spark, f"{self.location}/{_DELETION_MARKER}")
        )

    def write_key_rows(
        self, df: DataFrame, batch: int, replacing: DataFrame | None
    ) -> None:
        """Write a batch's keystats, which stay invisible until `write_lessons` commits the batch."""
        _write_with_ids(self.keystats_raw, df, batch, replacing)

    def write_lessons(
        self, df: DataFrame, batch: int, replacing: DataFrame | None
    ) -> None:
        """Write a batch's lessons. This is the final step and commits the whole batch."""
        _write_with_ids(self.lessons_raw, df, batch, replacing)

    def _finish_copy(self) -> Self:
        """Cache the max ids so that later writes need not scan for them, and refresh the views."""
        tables = (self.lessons_raw, self.keystats_raw)
        version = self.version()
        run_concurrently(
            self.spark, *(partial(_get_max_id, table, version) for table in tables)
        )
        self._refresh_views()
        return self

    def _refresh_views(self) -> None:
        if self.spark.conf.get(_VIEWS_SETTING, None) == self.location:
            self.register_views()

    def _compacted(self) -> dict[str, BatchTable]:
        return {
            "lessons_raw": self.lessons_raw,
            "keystats_raw": self.keystats_raw,
            **self._logs,
        }

    def _compaction_path(self, name: str) -> str:
        return f"{self.location}/compaction/{name}"

    def _half_compacted(self) -> list[str]:
        """Return the batch number and table names of a pending compaction, or an empty list."""
        return filesystem.read_text(
            self.spark, self._compaction_path("_PENDING")
        ).split()

    def _finish_compaction(self) -> None:
        if not (pending := self._half_compacted()):
            return
        batch = int(pending[0])

        def overwrite_table(name: str) -> None:
            table = self._compacted()[name]
            staging_path = self._compaction_path(name)
            df = self.spark.read.schema(to_ddl(table.schema)).parquet(staging_path)
            table.rebuild(df, batch, estimate_scan_bytes(df))
            if "id" in table.schema:
                last_id = filesystem.read_text(
                    self.spark, f"{staging_path}/{_LAST_ID_FILE}"
                )
                filesystem.write_text(
                    self.spark, f"{table.folder(batch)}/{_LAST_ID_FILE}", last_id
                )

        run_concurrently(
            self.spark, *(partial(overwrite_table, name) for name in pending[1:])
        )
        filesystem.write_text(self.spark, self._compaction_path("_PENDING"))

    def _commit(
        self,
        lessons: DataFrame,
        keystats: DataFrame,
        logs: dict[str, DataFrame],
        replacing: DataFrame | None,
    ) -> None:
        batch = self.version() + 1
        uncommitted = (
            name for name, table in self._logs.items() if table.last_batch() == batch
        )
        logs = {
            name: empty_dataframe(self.spark, _LOG_SCHEMAS[name])
            for name in uncommitted
        } | logs
        run_concurrently(
            self.spark,
            partial(self.write_key_rows, keystats, batch, replacing),
            *(partial(self._logs[name].append, df, batch) for name, df in logs.items()),
        )
        self.write_lessons(lessons, batch, replacing)
        self._refresh_views()


def _write_with_ids(
    table: BatchTable, df: DataFrame, batch: int, replacing: DataFrame | None
) -> None:
    """Write rows with new ids, interleaved across partitions to keep the id range roughly dense."""
    spark = table.spark
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    # The lower 33 bits hold the row's index within its partition.
    row_index = monotonically_increasing_id() % 2**33
    new_id = (
        row_index * num_partitions
        + spark_partition_id()
        + (_get_max_id(table, batch - 1) + 1)
    )
    table.upsert(df.coalesce(num_partitions).withColumn("id", new_id), batch, replacing)


def _get_max_id(table: BatchTable, through: int) -> int:
    """Return the max id as of batch `through`, caching it in a file.

    Ids increase from batch to batch, so only the latest non-empty batch has to be scanned.
    """
    batches = table.batches(through)
    if not batches:
        return 0
    latest_batch = max(batches)
    cache_path = f"{table.folder(latest_batch)}/{_LAST_ID_FILE}"
    if cached_id := filesystem.read_text(table.spark, cache_path):
        return int(cached_id)
    previous_batch = max(
        (batch for batch in batches if batch < latest_batch), default=NO_BATCH
    )
    max_id = (
        table.written_since(previous_batch, latest_batch).agg(F.max("id")).first()[0]
    )
    if max_id is None:
        max_id = _get_max_id(table, previous_batch)
    filesystem.write_text(table.spark, cache_path, str(max_id))
    return max_id
