"""Publish the three dashboard reports, in full or incrementally, and read them back."""

import logging
from collections.abc import Iterable
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number

from keycadence.operators.differences import diff_rows
from keycadence.operators.joins import only, anti_join
from keycadence.schemas import conform_to_schema
from keycadence.sources.outputs import Reports, ShardedOutput
from keycadence.workspace import run_concurrently, stage

log = logging.getLogger(__name__)

_ROW_KEYS = Reports(daily="day", key="key", weak="key")


def diff_reports(old: Reports[DataFrame], new: Reports[DataFrame]) -> DataFrame:
    """Return the `user_id`, `report`, `row_key` and `change` type of every row that differs."""
    changes = (
        diff_rows(before, after, ["user_id", row_key]).select(
            "user_id",
            lit(report_name).alias("report"),
            col(row_key).alias("row_key"),
            "change",
        )
        for report_name, row_key, before, after in zip(
            Reports._fields, _ROW_KEYS, old, new, strict=True
        )
    )
    return reduce(DataFrame.union, changes)


def _get_retained_lists(published: DataFrame, lists: DataFrame) -> DataFrame:
    return anti_join(published, lists.select("user_id").distinct())


def publish_weak_keys(lists: DataFrame, folder: ShardedOutput) -> DataFrame:
    """Publish weak-key lists, retaining the previous list for typists without a new one.

    Returns the typists whose previous list was retained.
    """
    lists = stage(conform_to_schema(lists, folder.schema))
    retained_lists = _get_retained_lists(folder.read(), lists)
    if folder.exists():
        retained_lists = stage(retained_lists)
        log.info(
            "kept the previous list of %d typists",
            retained_lists.filter("weak_rank = 1").count(),
        )
    folder.replace(lists.unionByName(retained_lists))
    return retained_lists.select("user_id").distinct()


def publish_changes(
    reports: Reports[DataFrame],
    folders: Reports[ShardedOutput],
    among: DataFrame | None = None,
    withheld: DataFrame | None = None,
    keep_previous_lists: bool = True,
) -> DataFrame:
    """Publish reports for the typists whose rows differ from the published files.

    Pass `among` if the reports cover only a subset of typists; only their shards are then read.
    Typists in `withheld` retain their published reports. The diff runs against the files
    themselves, so an interrupted run is completed by the next one. Returns the changed typists;
    if there are none, nothing is written.
    """
    published = Reports(*(folder.read(among) for folder in folders))
    lists = stage(reports.weak)
    if keep_previous_lists:
        lists = lists.unionByName(_get_retained_lists(published.weak, lists))
    reports = reports._replace(weak=lists)
    changed_typists = stage(
        diff_reports(published, reports).select("user_id").distinct()
    )
    if withheld is not None:
        changed_typists = stage(anti_join(changed_typists, withheld))
        report_pairs = zip(published, reports, strict=True)
        merged = (
            anti_join(new, withheld).unionByName(only(old, withheld))
            for old, new in report_pairs
        )
        reports = Reports(*merged)

    def publish(folder: ShardedOutput, df: DataFrame) -> None:
        if among is None:
            folder.replace(df, changed_typists)
        else:
            folder.update(only(df, changed_typists), changed_typists)

    changed_count = changed_typists.count()
    if changed_count:
        writes = (
            partial(publish, *target) for target in zip(folders, reports, strict=True)
        )
        run_concurrently(changed_typists.sparkSession, *writes)
    log.info("published new reports for %d typists", changed_count)
    return changed_typists


def fetch_reports(
    folders: Reports[ShardedOutput], typists: DataFrame | Iterable[int]
) -> Reports[DataFrame]:
    """Read the published reports of the given typists, scanning only their shards.

    Adds `row_no`, a 1-based row number per typist in the report's sort order. Duplicate typist IDs
    are ignored, and typists without reports produce no rows.
    """
    if not isinstance(typists, DataFrame):
        id_table = pa.table({"user_id": pa.array(list(typists), pa.int64())})
        typists = folders.daily.spark.createDataFrame(id_table)
    typists = stage(typists.select("user_id").distinct())

    def read_with_row_numbers(folder: ShardedOutput) -> DataFrame:
        window = Window.partitionBy("user_id").orderBy(
            *map(asc_nulls_last, folder.order)
        )
        row_no = row_number().over(window).cast("bigint").alias("row_no")
        return folder.read(typists).select("user_id", row_no, *list(folder.schema)[1:])

    return Reports(*map(read_with_row_numbers, folders))


def union_reports(reports: Reports[DataFrame]) -> DataFrame:
    """Union the three reports, labelling rows in `report` and filling missing columns with null."""
    labelled_reports = (
        df.select("user_id", lit(report_name).alias("report"), *df.columns[1:])
        for report_name, df in reports._asdict().items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_reports,
    )
