"""Archive of nested lessons, stored as JSON Lines with export field names and partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_list, sort_array, struct

from keycadence import schemas
from keycadence.functions.stamps import is_valid_timestamp, extract_month
from keycadence.operators.ordered import first_row_per_group
from keycadence.schemas import LESSON_KEY, conform_to_schema, to_ddl
from keycadence.workspace import estimate_task_count

# Limit the file size: gzip is not splittable, so a single task reads each compressed file.
LESSONS_PER_FILE = 100_000

# Maps table column names to export field names where the two differ.
EXPORT_FIELD_NAMES = {
    "time_stamp": "timeStamp",
    "text_type": "textType",
    "time_ms": "time",
    "code_point": "codePoint",
    "hit_count": "hitCount",
    "miss_count": "missCount",
    "time_to_type_ms": "timeToType",
}


def _to_export_schema(schema: schemas.Schema) -> schemas.Schema:
    return {
        EXPORT_FIELD_NAMES.get(name, name): data_type
        for name, data_type in schema.items()
    }


_ARCHIVE_FOLDER = "lesson_archive"
_LESSON_SCHEMA = {"user_id": "bigint", "month": "string", **schemas.NESTED_LESSON}
_ARCHIVE_SCHEMA = {
    **_to_export_schema(_LESSON_SCHEMA),
    "histogram": f"array<struct<{to_ddl(_to_export_schema(schemas.HISTOGRAM_ENTRY))}>>",
}


def nest_lessons(lessons: DataFrame, keystats: DataFrame) -> DataFrame:
    """Return one nested lesson per user and valid timestamp, with its key rows ordered by id.

    Lessons with the same user and timestamp are deduplicated, keeping the first one loaded.
    Aggregating key rows requires a sort, so the inputs are first repartitioned across enough
    tasks for each to sort in memory.
    """
    num_partitions = estimate_task_count(lessons, keystats)
    lessons, keystats = (
        df.filter(is_valid_timestamp()).repartition(num_partitions, *LESSON_KEY)
        for df in (lessons, keystats)
    )
    deduplicated_df = first_row_per_group(lessons, LESSON_KEY, ["id"]).drop("id")
    entry = struct("id", struct(*schemas.HISTOGRAM_ENTRY).alias("values"))
    histogram = sort_array(collect_list(entry))["values"].alias("histogram")
    histograms_df = keystats.groupBy(*LESSON_KEY).agg(histogram)
    joined_df = deduplicated_df.join(
        histograms_df.hint("merge"), list(LESSON_KEY), "left"
    )
    return joined_df.withColumn("histogram", coalesce("histogram", array()))


def write_archive(
    nested_df: DataFrame, location: str, compressed: bool = False
) -> None:
    """Overwrite the `lesson_archive` directory under `location` with the given nested lessons.

    JSON repeats the field names for every key row, so set `compressed` to write `.json.gz` files
    when archiving an entire store. `read_archive` supports both formats.
    """
    renamed_df = nested_df.withColumn("month", extract_month()).withColumnsRenamed(
        EXPORT_FIELD_NAMES
    )
    writer = conform_to_schema(renamed_df, _ARCHIVE_SCHEMA).write.option(
        "partitionOverwriteMode", "static"
    )
    if compressed:
        writer = writer.options(compression="gzip", maxRecordsPerFile=LESSONS_PER_FILE)
        writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.mode("overwrite").partitionBy("month").json(f"{location}/{_ARCHIVE_FOLDER}")


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read archived lessons using the table column names. Filtering on `month` prunes partitions."""
    archive_df = spark.read.json(
        f"{location}/{_ARCHIVE_FOLDER}", to_ddl(_ARCHIVE_SCHEMA), mode="FAILFAST"
    )
    column_mapping = {
        export_name: name for name, export_name in EXPORT_FIELD_NAMES.items()
    }
    return conform_to_schema(
        archive_df.withColumnsRenamed(column_mapping), _LESSON_SCHEMA
    )
