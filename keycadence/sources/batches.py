"""A Parquet table written in numbered batches, which makes writes idempotent.

Each batch is a `batch=N` directory, written by Spark and then committed with a marker file. Readers
see only committed batches, and rewriting a batch overwrites only that batch. An upsert stores its
new rows and, under `_replaced`, the keys whose earlier rows must be filtered out on read.
Concurrent writers are not supported.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from keycadence import filesystem
from keycadence.operators.joins import only, bloom_anti_join
from keycadence.schemas import Schema, conform_to_schema, to_ddl, empty_dataframe
from keycadence.sources.shards import (
    shard_id,
    shard_count_for_size,
    get_shards_for_keys,
)

NO_BATCH = -1
COMPACT_AFTER = 32


class BatchKind(StrEnum):
    """How a batch affects earlier batches. The value is the prefix of its marker file name."""

    APPEND = "_APPEND"
    UPSERT = "_UPSERT"
    FULL = "_FULL"
    LINK = "_LINK"


class _CommittedBatch(NamedTuple):
    """Metadata for a committed batch, which covers batches from `first` onward in `shards` shards."""

    kind: BatchKind
    first: int
    shards: int


@dataclass(frozen=True)
class BatchTable:
    """A batch table stored at `path`. An upsert replaces all rows that match on the `key` columns.

    Once there are `compact_after` active batches, the next write compacts the recent, small ones.
    Compacted rows keep their original batch number in `_origin`. Batches written by this instance
    are deleted once superseded. Large batches are partitioned by a hash of `shard_by`, which must
    be functionally dependent on `key`.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str] = ()
    compact_after: int | None = None
    shard_by: Sequence[str] = ()
    _written: set[int] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def batches(self, through: int | None = None) -> dict[int, BatchKind]:
        """Return the committed batches that make up the table as of batch `through`, oldest first."""
        return {
            batch_id: commit.kind for batch_id, commit in self._folders(through).items()
        }

    def last_batch(self) -> int:
        """Return the latest committed batch number, or `NO_BATCH` if there is none."""
        return max(self._folders(), default=NO_BATCH)

    def read(
        self, through: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch `through`. The result stays valid for at least one more write.

        If `among` is given, return only matching rows and prune shards that cannot contain them.
        """
        return self._current(self._folders(through), among).drop("_origin")

    def written_since(self, after_batch: int, through: int | None = None) -> DataFrame:
        """Return the rows of `read` written after `after_batch`, without scanning older batches."""
        newer_commits = {
            n: commit for n, commit in self._folders(through).items() if n > after_batch
        }
        return (
            self._current(newer_commits)
            .filter(col("_origin") > after_batch)
            .drop("_origin")
        )

    def replaced_since(self, after_batch: int, through: int | None = None) -> DataFrame:
        """Return the keys replaced by upserts after both `after_batch` and the latest full batch."""
        newer_commits = {
            n: commit for n, commit in self._folders(through).items() if n > after_batch
        }
        return (
            self._replaced(newer_commits)
            .filter(col("replaced_in") > after_batch)
            .drop("replaced_in")
        )

    def first_files(self) -> str:
        """Return the data path of the oldest batch, which is external for a linked table."""
        return self._files(*next(iter(self._folders().items())))

    def folder(self, batch_id: int) -> str:
        """Return the directory path for a batch."""
        return f"{self.path}/batch={batch_id}"

    def create(self) -> None:
        """Create the table with an empty first batch that stores the schema, unless it exists."""
        if not self._folders():
            self._write(
                empty_dataframe(self.spark, self.schema),
                0,
                _CommittedBatch(BatchKind.FULL, 0, 1),
            )

    def link(self, source_path: str) -> None:
        """Initialize the table from an existing Parquet table, which is then read in place."""
        if not filesystem.exists(self.spark, source_path):
            raise FileNotFoundError(source_path)
        fs, hadoop_path = filesystem.resolve_filesystem(self.spark, source_path)
        qualified_path = fs.makeQualified(hadoop_path).toString()
        filesystem.write_text(self.spark, f"{self.folder(0)}/_source", qualified_path)
        self._close(0, _CommittedBatch(BatchKind.LINK, 0, 1))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df` as batch `batch_id`."""
        self.upsert(df, batch_id, replacing=None)

    def upsert(self, df: DataFrame, batch_id: int, replacing: DataFrame | None) -> None:
        """Write `df`, replacing all earlier rows whose key appears in `replacing`."""
        prior_commits = self._folders(batch_id - 1)
        self._free_own_folders(keep={*prior_commits, batch_id})
        df = conform_to_schema(df, self.schema)
        replaced_key_dfs = []
        if replacing is not None:
            replaced_key_dfs.append(
                replacing.select(*self.key, lit(batch_id).alias("replaced_in"))
            )
        to_compact, size = self._due_for_merging(prior_commits)
        if to_compact:
            existing_df = reduce(
                self._without_replaced, replaced_key_dfs, self._current(to_compact)
            )
            df = existing_df.unionByName(df.withColumn("_origin", lit(batch_id)))
            if any(commit.kind == BatchKind.UPSERT for commit in to_compact.values()):
                replaced_key_dfs.append(self._replaced(to_compact))
        is_full = bool(to_compact) and to_compact == prior_commits
        kind = (
            BatchKind.FULL
            if is_full
            else BatchKind.UPSERT if replaced_key_dfs else BatchKind.APPEND
        )
        keys_df = (
            reduce(DataFrame.unionByName, replaced_key_dfs)
            if kind == BatchKind.UPSERT
            else None
        )
        self._write(
            df,
            batch_id,
            _CommittedBatch(
                kind, min(to_compact, default=batch_id), self._shards(size)
            ),
            keys_df,
        )

    def rebuild(self, df: DataFrame, batch_id: int, size: int = 0) -> None:
        """Overwrite the table and its history with `df`, whose estimated size is `size` bytes."""
        commit = _CommittedBatch(BatchKind.FULL, 0, self._shards(size))
        batch_df = conform_to_schema(df, self.schema).withColumn("batch", lit(batch_id))
        self._overwrite(batch_df, self.path, commit.shards, "batch")
        self._written.clear()
        if filesystem.exists(self.spark, self.folder(batch_id)):
            self._close(batch_id, commit)
        else:
            self._write(
                empty_dataframe(self.spark, self.schema),
                batch_id,
                commit._replace(shards=1),
            )

    def _folders(self, through: int | None = None) -> dict[int, _CommittedBatch]:
        commits = {}
        for marker in filesystem.glob_paths(
            self.spark, self.path, f"batch=*/{{{','.join(BatchKind)}}}*"
        ):
            batch_id, kind, *layout = re.split("[/-]", marker.rpartition("batch=")[2])
            first_batch, num_shards = layout or (
                0 if kind == BatchKind.FULL else batch_id,
                1,
            )
            commits[int(batch_id)] = _CommittedBatch(
                BatchKind(kind), int(first_batch), int(num_shards)
            )
        active_commits = {}
        for batch_id in sorted(commits, reverse=True):
            if through is None or batch_id <= through:
                active_commits[batch_id], through = (
                    commits[batch_id],
                    commits[batch_id].first - 1,
                )
        return dict(reversed(active_commits.items()))

    def _due_for_merging(
        self, commits: Mapping[int, _CommittedBatch]
    ) -> tuple[dict[int, _CommittedBatch], int]:
        """Return the batches to compact and their total size in bytes.

        Batches are selected newest first. Once more than half are selected, selection stops at a
        batch larger than all newer ones combined. A large, older batch is therefore rewritten
        only after the table has doubled in size.
        """
        to_compact, total_bytes = {}, 0
        if self.compact_after and len(commits) >= self.compact_after:
            for batch_id, commit in reversed(commits.items()):
                batch_bytes = filesystem.size(self.spark, self._files(batch_id, commit))
                if batch_bytes > total_bytes and len(to_compact) > len(commits) // 2:
                    break
                to_compact = {batch_id: commit, **to_compact}
                total_bytes = total_bytes + batch_bytes
        return to_compact, total_bytes

    def _free_own_folders(self, keep: set[int]) -> None:
        for batch_id in self._written - keep:
            filesystem.remove(self.spark, self.folder(batch_id))
            self._written.remove(batch_id)

    def _shards(self, size: int) -> int:
        return shard_count_for_size(self.spark, size) if self.shard_by else 1

    def _files(self, batch_id: int, commit: _CommittedBatch) -> str:
        if commit.kind == BatchKind.LINK:
            return filesystem.read_text(self.spark, f"{self.folder(batch_id)}/_source")
        return self.folder(batch_id)

    def _overwrite(
        self, df: DataFrame, path: str, num_shards: int, *partition_cols: str
    ) -> None:
        if num_shards > 1:
            sharded_df = df.withColumn("shard", shard_id(num_shards, self.shard_by))
            df = sharded_df.hint("rebalance", "shard")
            partition_cols = (*partition_cols, "shard")
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_cols
        )
        writer.mode("overwrite").parquet(path)

    def _write(
        self,
        df: DataFrame,
        batch_id: int,
        commit: _CommittedBatch,
        replaced_keys_df: DataFrame | None = None,
    ) -> None:
        self._overwrite(df, self.folder(batch_id), commit.shards)
        if replaced_keys_df is not None:
            replaced_keys_df.write.parquet(f"{self.folder(batch_id)}/_replaced/keys")
        self._close(batch_id, commit)

    def _close(self, batch_id: int, commit: _CommittedBatch) -> None:
        filesystem.write_text(
            self.spark, f"{self.folder(batch_id)}/{'-'.join(map(str, commit))}"
        )
        self._written.add(batch_id)

    def _current(
        self, commits: Mapping[int, _CommittedBatch], among: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(commits, among)
        later_commits = dict(list(commits.items())[1:])
        if any(commit.kind == BatchKind.UPSERT for commit in later_commits.values()):
            return self._without_replaced(df, self._replaced(later_commits))
        return df

    def _without_replaced(
        self, df: DataFrame, replaced_keys_df: DataFrame
    ) -> DataFrame:
        return bloom_anti_join(
            df, replaced_keys_df, self.key, expr("_origin < replaced_in")
        )

    def _replaced(self, commits: Mapping[int, _CommittedBatch]) -> DataFrame:
        schema = {
            **{name: self.schema[name] for name in self.key},
            "replaced_in": "int",
        }
        upsert_ids = (
            batch_id
            for batch_id, commit in commits.items()
            if commit.kind == BatchKind.UPSERT
        )
        return self._read(
            [f"{self.folder(batch_id)}/_replaced/keys" for batch_id in upsert_ids],
            schema,
        )

    def _read(self, paths: Sequence[str], schema: Schema, **options: str) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).options(**options).parquet(*paths)

    def _scan(
        self, commits: Mapping[int, _CommittedBatch], among: DataFrame | None
    ) -> DataFrame:
        """Read the given batches, including superseded rows, with each row's batch in `_origin`."""
        max_shards = max((commit.shards for commit in commits.values()), default=1)
        can_prune = among is not None and set(self.shard_by) <= set(among.columns)
        target_shards = (
            get_shards_for_keys(among, max_shards, self.shard_by) if can_prune else None
        )
        linked_paths, unsharded_paths, sharded_paths = [], [], []
        for batch_id, commit in commits.items():
            data_path = self._files(batch_id, commit)
            if commit.shards == 1:
                (
                    linked_paths if commit.kind == BatchKind.LINK else unsharded_paths
                ).append(data_path)
            elif target_shards is None:
                sharded_paths.append(data_path)
            else:
                candidate_paths = {
                    f"{data_path}/shard={shard % commit.shards}"
                    for shard in target_shards
                }
                sharded_paths += [
                    path
                    for path in candidate_paths
                    if filesystem.exists(self.spark, path)
                ]

        read_schema = {**self.schema, "_origin": "int", "batch": "int"}
        dfs = [
            self._read(paths, read_schema, basePath=self.path)
            for paths in (unsharded_paths, sharded_paths)
            if paths
        ]
        if linked_paths or not dfs:
            dfs.append(self._read(linked_paths, read_schema))
        columns = [
            *(f"`{name}`" for name in self.schema),
            "coalesce(_origin, batch, 0) AS _origin",
        ]
        combined_df = reduce(DataFrame.union, (df.selectExpr(*columns) for df in dfs))
        return combined_df if among is None else only(combined_df, among)
