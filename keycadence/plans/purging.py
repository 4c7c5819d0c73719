"""Purge inactive typists from all store files and published reports."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, equal_null, lit, when

from keycadence.functions.measures import total
from keycadence.functions.stamps import from_epoch_day, to_epoch_day, has_valid_date
from keycadence.operators.joins import anti_join
from keycadence.schemas import empty_dataframe
from keycadence.sources.batches import BatchTable
from keycadence.sources.outputs import Reports, ShardedOutput
from keycadence.sources.store import Store
from keycadence.workspace import run_concurrently, estimate_scan_bytes, stage

log = logging.getLogger(__name__)


def _summarize_activity(store: Store) -> DataFrame:
    """Return each typist's latest valid date across both raw tables and their row count in each."""
    last_day = F.max(when(has_valid_date(), to_epoch_day("time_stamp"))).alias("day")
    lessons, keystats = (
        df.groupBy("user_id").agg(last_day, count("*").alias(name))
        for df, name in ((store.lessons(), "lessons"), (store.keystats(), "key_rows"))
    )
    grouped = lessons.unionByName(keystats, allowMissingColumns=True).groupBy("user_id")
    counts = (total(name).alias(name) for name in ("lessons", "key_rows"))
    return grouped.agg(from_epoch_day(F.max("day")).alias("last_date"), *counts)


def _delete_from_state(table: BatchTable, typists: DataFrame) -> None:
    if table.batches():
        retained_rows = stage(anti_join(table.read(), typists))
        table.rebuild(
            retained_rows, table.last_batch(), estimate_scan_bytes(retained_rows)
        )


def delete_typists(
    store: Store, folders: Reports[ShardedOutput], typists: DataFrame
) -> None:
    """Delete the given typists from the published reports and the store. `typists` must be staged.

    The raw tables are rewritten last, so a retry after an interruption selects the same typists.
    The source of a shallow copy and streaming checkpoints are outside the store and not modified.
    """
    outputs = [
        output
        for output in (*folders, store.daily_metrics, store.key_metrics)
        if output.exists()
    ]
    state_tables = (
        store.daily_state,
        store.key_state,
        store.stamp_state,
        store.mark_state,
    )
    store.set_erasing(True)
    run_concurrently(
        store.spark,
        *(
            partial(output.update, empty_dataframe(store.spark, output.schema), typists)
            for output in outputs
        ),
        *(partial(_delete_from_state, table, typists) for table in state_tables),
    )
    store.compact(erasing=typists)
    store.set_erasing(False)


def purge_inactive(
    store: Store, folders: Reports[ShardedOutput], cutoff: str
) -> DataFrame:
    """Delete typists whose latest valid date is before `cutoff`, retaining those without one.

    Returns every typist with `last_date`, `purged`, `removed_lessons` and `removed_key_rows`.
    Nothing is written if there are no inactive typists.
    """
    is_inactive = equal_null(
        col("last_date") < date.fromisoformat(cutoff).isoformat(), lit(True)
    )
    removed_counts = {
        f"removed_{name}": when(is_inactive, col(name)).otherwise(0)
        for name in ("lessons", "key_rows")
    }
    flagged = _summarize_activity(store).withColumns(
        {"purged": is_inactive, **removed_counts}
    )
    results = stage(flagged.drop("lessons", "key_rows"))
    typist_count, lesson_count, key_row_count = results.agg(
        count_if("purged"), *map(total, removed_counts)
    ).first()
    if typist_count:
        delete_typists(
            store, folders, stage(results.filter("purged").select("user_id"))
        )
    log.info(
        "purged %d typists with %d lessons and %d key rows",
        typist_count,
        lesson_count,
        key_row_count,
    )
    return results
