"""Store setup and ingestion of CSV history files and JSON exports."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from keycadence.functions.stamps import date_prefix
from keycadence.metrics import audits
from keycadence.plans import bootstrap, importing
from keycadence.schemas import KEY_ROW
from keycadence.sources import exports, history
from keycadence.sources.store import Store
from keycadence.sources.tables import Tables, create_scratch_store


def create_store_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create a store, load the raw tables, rerun the creation, and describe the stored tables."""
    store = create_scratch_store(spark).create().fill_from(*Tables(spark, folder).raw())
    return store.create().describe()


def read_lessons_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all valid lesson history files into typed rows."""
    return history.parse_history_rows(
        Tables(spark, folder).read("history_files"), history.LESSONS_CSV
    )


def read_keystats_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all valid keystats history files into typed rows."""
    return history.parse_history_rows(
        Tables(spark, folder).read("history_files"), history.KEYSTATS_CSV
    )


def validate_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each history file's validation error, or its record count if it is valid."""
    return bootstrap.validate_history(Tables(spark, folder).read("history_files"))


def csv_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history files into an empty store and return each file's load status."""
    files = Tables(spark, folder).read("history_files")
    return bootstrap.load_history(
        create_scratch_store(spark).create(), files
    ).files.drop("problem")


def validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export's validation error, or its record counts if it is valid."""
    return exports.summarize_exports(Tables(spark, folder).read("export_files"))


def flatten_export_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Explode every valid export into one key row per histogram entry."""
    parsed = exports.parse_exports(Tables(spark, folder).read("export_files"))
    key_rows = exports.explode_key_rows(
        exports.explode_lessons(parsed, "export_id"), "export_id", "lesson_no"
    )
    return key_rows.select("export_id", "lesson_no", "entry_no", "user_id", *KEY_ROW)


def export_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each typist's latest export into an empty store and return the stored lessons."""
    store = create_scratch_store(spark).create()
    importing.import_latest(store, Tables(spark, folder).read("export_files"))
    return store.lessons().drop("id")


def incremental_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import each typist's latest export and return the new and total stored row counts."""
    tables = Tables(spark, folder)
    store = tables.working_copy()
    import_log = importing.import_latest(store, tables.read("export_files")).drop(
        "validity"
    )
    lesson_stats = store.lessons().groupBy("user_id")
    lesson_stats = lesson_stats.agg(
        count("*").alias("stored_lessons"), F.max("time_stamp").alias("new_mark")
    )
    key_row_counts = (
        store.keystats().groupBy("user_id").agg(count("*").alias("stored_key_rows"))
    )
    log_cols = import_log.drop("user_id").columns
    return (
        import_log.join(lesson_stats, "user_id", "left")
        .join(key_row_counts, "user_id", "left")
        .fillna(0, ["stored_lessons", "stored_key_rows"])
        .select("user_id", *log_cols, "stored_lessons", "stored_key_rows", "new_mark")
    )


class _CrashingStore(Store):
    """Simulates a worst-case crash by failing each batch after its key rows are written."""

    def write_lessons(self, *_) -> None:
        raise InterruptedError("stopped between the two table writes")


def import_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt an import between its two writes, rerun it, and return the store's daily totals."""
    tables = Tables(spark, folder)
    location = tables.working_copy().location
    export_files = tables.read("export_files")
    with suppress(InterruptedError):
        importing.import_latest(_CrashingStore(spark, location), export_files)
    store = Store(spark, location)
    importing.import_latest(store, export_files)
    daily_totals = audits.compare_table_totals(
        store.lessons(), store.keystats(), date_prefix().alias("day")
    )
    total_exprs = (
        "lesson_rows",
        "key_rows",
        "chars AS total_chars",
        "hits AS total_hits",
    )
    return daily_totals.selectExpr("user_id", "day", *total_exprs)


def import_marks(
    spark: SparkSession, folder: str, run_date: str = "2024-10-01"
) -> DataFrame:
    """Return each typist's watermark and flag those where a bad timestamp blocks imports."""
    return audits.audit_watermarks(Tables(spark, folder).lessons(), run_date)


def late_lesson_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find exported lessons that were never stored and are below the typist's watermark."""
    tables = Tables(spark, folder)
    return audits.find_skipped_lessons(tables.read("export_files"), tables.lessons())
