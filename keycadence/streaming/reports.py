"""Streaming reports built from the lesson feed. Messages may arrive out of order."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    substring,
    when,
    zeroifnull,
)

from keycadence import schemas
from keycadence.functions.measures import mean_from_totals, try_cast_bigint, wpm
from keycadence.functions.stamps import (
    date_prefix,
    parse_timestamp,
    is_valid_timestamp,
    format_timestamp,
)
from keycadence.metrics import daily, habits, keys
from keycadence.sources.exports import explode_key_rows
from keycadence.streaming.job import FeedJob
from keycadence.workspace import stage

_DAY_SCHEMA = {"user_id": "bigint", "day": "string"}
_KEY_SCHEMA = {"user_id": "bigint", "key": "string"}
_WEAK_KEY_SCHEMA = {
    **_KEY_SCHEMA,
    "weak_rank": "bigint",
    "attempts": "bigint",
    "errors": "bigint",
    "avg_latency": "double",
    "miss_rate": "double",
    "weak_score": "double",
}
_SESSION_SCHEMA = {
    "user_id": "bigint",
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
    **habits.SPAN_TOTALS,
}
_WINDOW_SCHEMA = {
    "window_start": "string",
    "messages": "bigint",
    "typists": "bigint",
    "avg_wpm": "double",
    "bad_stamps": "bigint",
    "late_messages": "bigint",
}


@dataclass
class LiveDailyReport(FeedJob):
    """Maintains each user's daily metrics. A late lesson updates the day on which it was typed.

    Time to first error is a mean of minimums, which a single streaming aggregation cannot compute.
    Per-timestamp totals are therefore appended to a table, from which the days affected by a batch
    are re-aggregated. The table is sharded by user and day to avoid scanning a shared account's
    full history.
    """

    def __post_init__(self):
        self.stamps = self.table(
            "stamp_totals", schemas.STAMP_TOTALS, by=schemas.TYPIST_DAY_KEY
        )
        self.days = self.table(
            "days", {**_DAY_SCHEMA, **schemas.DAY_MEASURES}, *_DAY_SCHEMA
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return self.each_message_once(source)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        lessons = self.hold(batch_df)
        batch_totals = daily.merge_stamp_totals(
            daily.stamp_totals(lessons, explode_key_rows(lessons))
        )
        self.stamps.append(batch_totals.withColumn("day", date_prefix()), batch)
        affected_days = lessons.select("user_id", date_prefix().alias("day")).distinct()
        merged_totals = daily.merge_stamp_totals(
            self.stamps.read(batch, among=affected_days)
        )
        self.days.upsert(
            daily.derive_daily_metrics(daily.day_totals(merged_totals)),
            batch,
            replacing=affected_days,
        )

    def result(self) -> DataFrame:
        return self.days.read()


@dataclass
class LiveWeakKeys(FeedJob):
    """Maintains each user's weak-key list.

    Spark keeps per-key counts as state and emits those updated in each batch. A change to one key
    can shift the user's latency scale, so the user's whole list is rescored and replaced.
    """

    output_mode = "update"

    def __post_init__(self):
        counts_schema = {**_KEY_SCHEMA, **schemas.KEY_TOTALS}
        self.counts = self.table(
            "key_counts", counts_schema, *_KEY_SCHEMA, by=schemas.TYPIST_KEY
        )
        self.lists = self.table("weak_keys", _WEAK_KEY_SCHEMA, "user_id")

    def prepare(self, source: DataFrame) -> DataFrame:
        return keys.key_counts(explode_key_rows(self.each_message_once(source)))

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        updated_counts = self.hold(batch_df)
        self.counts.upsert(updated_counts, batch, replacing=updated_counts)
        user_ids = updated_counts.select("user_id").distinct()
        scored_keys = keys.with_scores(
            keys.with_rates(self.counts.read(batch, among=user_ids))
        )
        self.lists.upsert(keys.weak_keys(scored_keys), batch, replacing=user_ids)

    def result(self) -> DataFrame:
        return self.lists.read()


@dataclass
class LiveSessions(FeedJob):
    """Sessionizes each user's lessons. A late lesson may extend a session or merge two.

    Spark's built-in session windows emit a session only after the watermark closes it. Instead,
    this job merges stored sessions with the time spans of new lessons and upserts only the
    sessions that changed.
    """

    gap: timedelta = habits.SESSION_GAP

    def __post_init__(self):
        self.sessions = self.table(
            "sessions", _SESSION_SCHEMA, "user_id", "first_at", by=schemas.TYPIST_KEY
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return self.each_message_once(
            source.filter(is_valid_timestamp()).drop("histogram")
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        new_spans = self.hold(habits.lesson_spans(batch_df, self.gap))
        stored_sessions = self.sessions.read(
            batch - 1, among=new_spans.select("user_id").distinct()
        )
        is_new = isnotnull("slot")
        merged_sessions = habits.merge_session_spans(
            new_spans.unionByName(stored_sessions, allowMissingColumns=True),
            self.gap,
            bool_or(is_new).alias("changed"),
            collect_list(when(~is_new, col("first_at"))).alias("absorbed"),
        )
        updated_sessions = stage(merged_sessions.filter("changed"))
        replaced_keys = updated_sessions.select(
            "user_id", explode("absorbed").alias("first_at")
        )
        self.sessions.upsert(updated_sessions, batch, replacing=replaced_keys)

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            "user_id",
            format_timestamp("first_at").alias("first_stamp"),
            format_timestamp("last_at").alias("last_stamp"),
            "lessons",
            try_cast_bigint(zeroifnull("length")).alias("total_chars"),
            mean_from_totals("wpm").alias("avg_wpm"),
        )


@dataclass
class FeedMonitor(FeedJob):
    """Tracks messages, users, speed and late arrivals in 1-hour windows sliding every 15 minutes.

    Streaming aggregations do not support distinct counts, so users are counted from a second
    branch of the feed that is deduplicated by window and user.
    """

    output_mode = "update"

    def __post_init__(self):
        self.windows = self.table("windows", _WINDOW_SCHEMA, "window_start")

    def prepare(self, source: DataFrame) -> DataFrame:
        def assign_windows(df: DataFrame) -> DataFrame:
            window = F.window("received_at", "60 minutes", "15 minutes")
            windowed = df.withColumn("window", window)
            window_start = substring(col("window.start").cast("string"), 1, 16)
            return windowed.withColumn("window_start", window_start).drop("window")

        is_late = col("received_at") > parse_timestamp() + timedelta(minutes=60)
        messages = self.each_message_once(
            source.select("message_id", "received_at", "time_stamp", "speed")
        )
        distinct_users = (
            assign_windows(source).select("window_start", "user_id").dropDuplicates()
        )
        combined = assign_windows(messages).unionByName(
            distinct_users, allowMissingColumns=True
        )
        return combined.groupBy("window_start").agg(
            count("message_id").alias("messages"),
            count("user_id").alias("typists"),
            avg(wpm()).alias("avg_wpm"),
            (count("message_id") - count_if(is_valid_timestamp())).alias("bad_stamps"),
            count_if(is_late).alias("late_messages"),
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        updated_windows = self.hold(batch_df)
        self.windows.upsert(updated_windows, batch, replacing=updated_windows)

    def result(self) -> DataFrame:
        return self.windows.read()
