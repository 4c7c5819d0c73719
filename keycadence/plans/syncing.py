"""Ingest the lesson feed, which has one lesson per message and may have late or duplicate data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct

from keycadence.operators.joins import null_safe_join, anti_join
from keycadence.operators.ordered import first_row_per_group
from keycadence.plans.state import read_stored_stamps
from keycadence.schemas import LESSON_KEY
from keycadence.sources.exports import explode_key_rows
from keycadence.sources.store import Store
from keycadence.workspace import stage

_ARRIVAL_ORDER = ("received_at", "message_id")


def append_new_lessons(store: Store, feed: DataFrame) -> DataFrame:
    """Append the earliest message for each typist and timestamp not yet stored, however late.

    Returns the appended messages. Existing rows are never modified.
    """
    deduplicated = first_row_per_group(
        feed.filter("time_stamp IS NOT NULL"), LESSON_KEY, _ARRIVAL_ORDER
    )
    new_lessons = stage(anti_join(deduplicated, read_stored_stamps(store, near=feed)))
    if not new_lessons.isEmpty():
        store.append(new_lessons, explode_key_rows(new_lessons))
    return new_lessons


def merge_lessons(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert the latest message for each typist and timestamp, replacing all matching stored rows.

    Returns the merged messages, each with its `action`: `inserted` or `replaced`. They are also
    recorded in the merge log, so later runs skip them and any older messages for the same lesson.
    Messages with a null timestamp cannot be matched to a lesson and are quarantined.
    """
    latest = first_row_per_group(
        feed.filter("time_stamp IS NOT NULL"), LESSON_KEY, [*map(desc, _ARRIVAL_ORDER)]
    )
    arrival_order = struct(*_ARRIVAL_ORDER)
    merge_log = store.log("merge_log", among=feed.select("user_id").distinct())
    applied = merge_log.select(*LESSON_KEY, arrival_order.alias("applied"))
    pending = null_safe_join(
        latest, applied, LESSON_KEY, "left_anti", col("applied") >= arrival_order
    )
    existing_keys = read_stored_stamps(store, near=feed).withColumn(
        "action", lit("replaced")
    )
    upserts = stage(
        null_safe_join(pending, existing_keys, LESSON_KEY).fillna(
            {"action": "inserted"}
        )
    )

    quarantined_ids = store.log("quarantined_messages").select("message_id")
    invalid_messages = anti_join(
        feed.filter("time_stamp IS NULL").dropDuplicates(["message_id"]),
        quarantined_ids,
    )
    if not (upserts.isEmpty() and invalid_messages.isEmpty()):
        store.upsert(
            upserts,
            explode_key_rows(upserts),
            merge_log=upserts,
            quarantined_messages=invalid_messages,
        )
    return upserts.select(*LESSON_KEY, "action", "message_id")
