"""Streaming jobs that import exports on arrival and incrementally refresh metrics and reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from keycadence import filesystem
from keycadence.plans import building, importing
from keycadence.plans.publishing import publish_changes
from keycadence.sources.outputs import Reports, ShardedOutput
from keycadence.sources.store import Store
from keycadence.streaming.job import TableJob
from keycadence.workspace import stage


@dataclass
class ExportImport(TableJob):
    """Imports a stream of exports into a store. The result is the store's import log."""

    store: Store

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        importing.import_sequentially(self.store, batch_df)

    def result(self) -> DataFrame:
        return self.store.log("import_log")


@dataclass
class LiveRefresh(ExportImport):
    """Imports exports, updates metrics and publishes reports. The result is the weak-key report.

    The job records the last store version it published, so a failure between importing and
    publishing only delays the reports.
    """

    folders: Reports[ShardedOutput]

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        super().apply(batch_df, batch)
        self.catch_up()

    def catch_up(self) -> None:
        """Publish changes since the last published version, or run a full build the first time."""
        version_path = f"{self.location}/published_version"
        version_text = filesystem.read_text(self.spark, version_path)
        published_version = int(version_text) if version_text else None
        current_version = self.store.version()
        if published_version == current_version:
            return
        if published_version is None:
            building.build_metrics(self.store, self.folders)
        else:
            user_ids = stage(
                self.store.touched_since(published_version).select("user_id").distinct()
            )
            reports = building.update_metrics(self.store, user_ids)
            publish_changes(
                reports, self.folders, among=user_ids, keep_previous_lists=False
            )
        filesystem.write_text(self.spark, version_path, str(current_version))

    def result(self) -> DataFrame:
        return self.folders.weak.read()
