"""A streaming log of missed keys, enriched with the context of their lessons."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from keycadence.functions.measures import wpm
from keycadence.functions.stamps import date_prefix, is_valid_timestamp
from keycadence.functions.text import has_key, filter_valid_keys
from keycadence.schemas import LESSON_KEY, empty_dataframe
from keycadence.streaming.job import TableJob
from keycadence.workspace import estimate_task_count

NUM_SALTS = 8

_BASE_SCHEMA = {"id": "bigint", "user_id": "bigint", "time_stamp": "string"}
_LESSON_CONTEXT_SCHEMA = {
    **_BASE_SCHEMA,
    "layout": "string",
    "text_type": "string",
    "speed": "double",
}
_MISS_SCHEMA = {
    **_BASE_SCHEMA,
    "key_char": "string",
    "miss_count": "bigint",
    "time_to_type_ms": "bigint",
}
_EVENT_SCHEMA = {
    "is_lesson": "boolean",
    "day": "string",
    **_LESSON_CONTEXT_SCHEMA,
    **_MISS_SCHEMA,
}
_MISSED_KEY_SCHEMA = {
    "keystat_id": "bigint",
    "lesson_id": "bigint",
    "user_id": "bigint",
    "time_stamp": "string",
    "key": "string",
    "miss_count": "bigint",
    "time_to_type_ms": "bigint",
    "layout": "string",
    "text_type": "string",
    "wpm": "double",
}


def _select_lesson_context(lessons: DataFrame) -> DataFrame:
    return lessons.filter(is_valid_timestamp()).select(*_LESSON_CONTEXT_SCHEMA)


def _misses(keystats: DataFrame) -> DataFrame:
    return keystats.filter(
        has_key() & (col("miss_count") > 0) & is_valid_timestamp()
    ).select(*_MISS_SCHEMA)


def missed_keys_in_context(
    lessons: DataFrame,
    keystats: DataFrame,
    salts: int = NUM_SALTS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join missed keys to lessons on user and timestamp, excluding invalid timestamps.

    Accepts batch or streaming DataFrames. The join key is salted to spread one lesson's keystats
    over `salts` partitions, at the cost of replicating each lesson that many times. The planner
    underestimates the size of the replicated side; setting `num_partitions` prevents it from
    broadcasting that side or coalescing the partitions.
    """
    contexts = _select_lesson_context(lessons).select(
        *LESSON_KEY,
        col("id").alias("lesson_id"),
        "layout",
        "text_type",
        wpm().alias("wpm")
    )
    misses = filter_valid_keys(_misses(keystats)).withColumnRenamed("id", "keystat_id")
    salted_misses = misses.withColumn("salt", pmod(F.hash("keystat_id"), lit(salts)))
    salted_contexts = contexts.withColumn("salt", explode(lit(list(range(salts)))))
    join_keys = [*LESSON_KEY, "salt"]
    if num_partitions:
        salted_misses = salted_misses.repartition(num_partitions, *join_keys)
        salted_contexts = salted_contexts.repartition(num_partitions, *join_keys).hint(
            "merge"
        )
    return salted_misses.join(salted_contexts, join_keys).select(*_MISSED_KEY_SCHEMA)


@dataclass
class MissedKeyLog(TableJob):
    """Joins a lesson stream to a keystat stream, regardless of arrival order or delay.

    State can never be evicted, and Spark's stream-stream join costs several RocksDB lookups and
    writes per row. Instead, incoming rows are appended to a table, and each batch is joined to
    itself and to earlier rows with the same lesson key. The table is sharded by day because live
    rows span only a few days. Salting spreads one lesson's keystats over `salts` partitions.
    """

    salts: int = NUM_SALTS

    def __post_init__(self):
        self.arrivals = self.table("arrivals", _EVENT_SCHEMA, by=["day"])
        self.missed_keys = self.table("missed_keys", _MISSED_KEY_SCHEMA)

    def writer(self, lessons: DataFrame, keystats: DataFrame) -> DataStreamWriter:
        misses = _misses(keystats).withColumn("is_lesson", lit(False))
        contexts = _select_lesson_context(lessons).withColumn("is_lesson", lit(True))
        events = misses.unionByName(contexts, allowMissingColumns=True)
        return super().writer(events.withColumn("day", date_prefix()))

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.arrivals.append(batch_df, batch)
        new = self.arrivals.written_since(batch - 1, batch)
        previous = (
            self._partners(new, batch - 1)
            if batch
            else empty_dataframe(self.spark, _EVENT_SCHEMA)
        )
        num_partitions = int(
            self.spark.conf.get("spark.sql.shuffle.partitions", None)
            or estimate_task_count(new)
        )

        def join_events(lesson_source: DataFrame, miss_source: DataFrame) -> DataFrame:
            lessons = lesson_source.filter("is_lesson")
            keystats = miss_source.filter("NOT is_lesson")
            return missed_keys_in_context(lessons, keystats, self.salts, num_partitions)

        # Each match is written exactly once, by the batch in which the later of its rows arrives.
        self.missed_keys.append(
            join_events(previous.union(new), new).union(join_events(new, previous)),
            batch,
        )

    def _partners(self, new: DataFrame, through: int) -> DataFrame:
        """Read stored events with the same lesson keys as `new`, as of batch `through`.

        The explicit day filter lets Parquet skip other days through predicate pushdown.
        """
        days = [row.day for row in new.select("day").distinct().collect()]
        stored_events = self.arrivals.read(
            through, among=new.select("day", *LESSON_KEY).distinct()
        )
        return stored_events.filter(col("day").isin(days))

    def result(self) -> DataFrame:
        return self.missed_keys.read()
