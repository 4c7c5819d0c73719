"""Jobs that compare each message with the user's earlier ones: classification and slump alerts.

Micro-batches must be in arrival order (`received_at`, then `message_id`); rows within a batch may
be unordered. Per-user state is stored in a table rather than in a per-key stateful function, which
would send all of a shared account's messages to a single task.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, isnull, lag, lit, when

from keycadence.functions.measures import wpm
from keycadence.functions.stamps import is_valid_timestamp
from keycadence.metrics.audits import marks
from keycadence.operators.joins import only
from keycadence.operators.ordered import (
    agg_preceding,
    first_row_per_group,
    split_overlapping_chunks,
    top_n_per_group,
    with_row_number,
    with_running_aggregates,
)
from keycadence.schemas import LESSON_FEED, LESSON_KEY, HIGH_WATER_MARKS, TYPIST_KEY
from keycadence.streaming.job import FeedJob
from keycadence.workspace import run_concurrently, stage

_ARRIVAL_ORDER = ("received_at", "message_id")
_MESSAGE_SCHEMA = {"message_id": "bigint", "user_id": "bigint", "time_stamp": "string"}
_TOLERANCE = 1e-9


@dataclass
class LessonClassifier(FeedJob):
    """Classifies each message against the user's high-water mark (their max timestamp so far).

    A message is `unusable` if it has no valid timestamp, a `repeat` if the user has already sent
    that timestamp, `late` if it is earlier than the high-water mark, and `new` otherwise. All
    messages except repeats are stored in full, in one table per verdict.
    """

    def __post_init__(self):
        self.verdicts = self.table(
            "verdicts", {**_MESSAGE_SCHEMA, "mark": "string", "verdict": "string"}
        )
        self.marks = self.table("marks", HIGH_WATER_MARKS, "user_id", by=TYPIST_KEY)
        self.messages = {
            "new": self.table("new_lessons", LESSON_FEED),
            "late": self.table("late_lessons", LESSON_FEED),
            "unusable": self.table("quarantine", LESSON_FEED),
        }

    def prepare(self, source: DataFrame) -> DataFrame:
        # A second branch emits a row with a null message_id the first time a lesson key is seen.
        first_seen_keys = (
            source.filter(is_valid_timestamp()).select(*LESSON_KEY).dropDuplicates()
        )
        return self.each_message_once(source).unionByName(
            first_seen_keys, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        classified = stage(self._with_verdicts(self.hold(batch_df), batch - 1))
        updated_marks = marks(classified.filter("verdict = 'new'"))
        run_concurrently(
            self.spark,
            partial(self.verdicts.append, classified, batch),
            partial(self.marks.upsert, updated_marks, batch, replacing=updated_marks),
            *(
                partial(
                    table.append, classified.filter(col("verdict") == verdict), batch
                )
                for verdict, table in self.messages.items()
            ),
        )

    def _with_verdicts(self, batch_df: DataFrame, previous_batch: int) -> DataFrame:
        messages = batch_df.filter("message_id IS NOT NULL")
        first_seen_keys = batch_df.filter("message_id IS NULL").select(*LESSON_KEY)
        with_marks = with_running_aggregates(
            messages,
            TYPIST_KEY,
            _ARRIVAL_ORDER,
            carry_in=self.marks.read(
                previous_batch, among=messages.select("user_id").distinct()
            ),
            mark=agg_preceding("max", when(is_valid_timestamp(), col("time_stamp"))),
        )
        first_messages = only(
            first_row_per_group(messages, LESSON_KEY, _ARRIVAL_ORDER), first_seen_keys
        )
        unseen_flags = first_messages.select("message_id", lit(True).alias("unseen"))
        verdict = (
            when(~is_valid_timestamp(), "unusable")
            .when(isnull("unseen"), "repeat")
            .when(col("time_stamp") < col("mark"), "late")
            .otherwise("new")
        )
        return with_marks.join(unseen_flags, "message_id", "left").withColumn(
            "verdict", verdict
        )

    def result(self) -> DataFrame:
        return self.verdicts.read()


@dataclass
class SlumpAlerts(FeedJob):
    """Emits one alert at the start of each slump in a user's typing speed.

    A user is in a slump when the average speed of their last `recent` lessons is below `share`
    times the average of the preceding `usual` lessons. Only each user's last `recent + usual`
    speeds are kept as state between batches.
    """

    recent: int = 3
    usual: int = 10
    share: float = 0.9

    def __post_init__(self):
        self.span = self.recent + self.usual
        alert_schema = {
            **_MESSAGE_SCHEMA,
            "recent_wpm": "double",
            "usual_wpm": "double",
        }
        self.alerts = self.table("alerts", alert_schema)
        speed_schema = {"user_id": "bigint", "lesson_no": "bigint", "wpm": "double"}
        self.last_speeds = self.table(
            "last_speeds", speed_schema, "user_id", by=TYPIST_KEY
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        speeds = source.filter("speed > 0").select(
            *_MESSAGE_SCHEMA, "received_at", wpm().alias("wpm")
        )
        return self.each_message_once(speeds)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        messages = self.hold(batch_df)
        user_ids = messages.select("user_id").distinct()
        history = self.last_speeds.read(batch - 1, among=user_ids)
        offsets = history.groupBy("user_id").agg(F.max("lesson_no").alias("lesson_no"))
        numbered = with_row_number(
            messages, TYPIST_KEY, _ARRIVAL_ORDER, "lesson_no", offsets
        )
        speeds = stage(numbered.unionByName(history, allowMissingColumns=True))
        last_speeds = top_n_per_group(
            speeds, TYPIST_KEY, [desc("lesson_no")], self.span, "age"
        )
        run_concurrently(
            self.spark,
            partial(self.alerts.append, self._slump_starts(speeds), batch),
            partial(self.last_speeds.upsert, last_speeds, batch, replacing=user_ids),
        )

    def _slump_starts(self, speeds: DataFrame) -> DataFrame:
        window = Window.partitionBy("user_id", "chunk").orderBy("lesson_no")
        moving_averages = {
            "recent_wpm": avg("wpm").over(window.rowsBetween(1 - self.recent, 0)),
            "usual_wpm": avg("wpm").over(
                window.rowsBetween(1 - self.span, -self.recent)
            ),
        }
        shortfall = self.share * col("usual_wpm") - col("recent_wpm")
        return (
            split_overlapping_chunks(speeds, "lesson_no", before=self.span)
            .withColumns(moving_averages)
            .withColumn(
                "slump", (col("lesson_no") >= self.span) & (shortfall > _TOLERANCE)
            )
            .withColumn("slump_before", lag("slump", default=False).over(window))
            .filter(
                "slump AND NOT slump_before AND NOT is_context AND message_id IS NOT NULL"
            )
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
