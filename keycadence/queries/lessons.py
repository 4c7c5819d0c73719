"""Lesson-level queries: progress, trends, habits and comparisons across typists."""

from pyspark.sql import DataFrame, SparkSession

from keycadence.metrics import accounts, habits, population, progress, trends
from keycadence.sources.tables import Tables
from keycadence.workspace import scratch_folder


def typist_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each typist's total practice, accuracy, and initial and current speed."""
    return progress.typist_summary(Tables(spark, folder).lessons())


def personal_bests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lessons in which a typist set a new speed record."""
    return progress.personal_bests(Tables(spark, folder).lessons())


def smoothed_wpm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exponential moving average of speed over each typist's lessons."""
    return progress.smoothed_wpm(Tables(spark, folder).lessons())


def outlier_lessons(spark: SparkSession, folder: str) -> DataFrame:
    """Find lessons whose speed is an outlier for their typist, e.g. due to pasted text."""
    return progress.outlier_lessons(Tables(spark, folder).lessons())


def layout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each typist's runs on one layout, with the speed just before and after each switch."""
    return progress.layout_runs(Tables(spark, folder).lessons())


def progress_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each typist's history into phases of stable speed."""
    return progress.progress_phases(Tables(spark, folder).lessons())


def period_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each typist's metrics by week, month and year, with the previous period's speed."""
    return trends.period_metrics(*Tables(spark, folder).raw())


def calendar_rolling_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling speed over calendar days, for charts with an evenly spaced time axis."""
    return trends.calendar_rolling_metrics(Tables(spark, folder).lessons())


def text_type_rolling_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling speed and error rate per text type, so harder text does not skew trends."""
    return trends.text_type_rolling_metrics(Tables(spark, folder).lessons())


def practice_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each typist's lessons and return each session's size, speed and error rate."""
    return habits.practice_sessions(Tables(spark, folder).lessons())


def session_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how speed and errors change from one lesson to the next within a session."""
    return habits.session_fatigue(Tables(spark, folder).lessons())


def practice_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each typist's daily practice streaks, the gaps between them and the longest streak."""
    return habits.practice_streaks(Tables(spark, folder).lessons())


def hour_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile activity by hour of week, with performance relative to the typists' baselines."""
    return habits.hour_of_week_profile(Tables(spark, folder).lessons())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly cohort retention and the speed of retained typists."""
    return habits.cohort_retention(Tables(spark, folder).lessons())


def layout_text_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate speed and error rate by layout and text type, with subtotals and a grand total."""
    return population.layout_text_type_totals(Tables(spark, folder).lessons())


def weekly_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 fastest typists of each week, with their previous week's rank."""
    return population.weekly_leaderboard(Tables(spark, folder).lessons())


def population_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the speed distribution after each hour of practice, as a progress benchmark."""
    return population.population_learning_curve(Tables(spark, folder).lessons())


def approx_speed_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each lesson's speed percentile rank within its text type."""
    return population.speed_percentile_ranks(Tables(spark, folder).lessons())


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts linked by lesson history copied from one to another."""
    return accounts.find_linked_accounts(Tables(spark, folder).lessons())


def approx_active_typists(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active typists from stored daily sketches."""
    location = scratch_folder(spark, "sketches")
    sketches = population.store_typist_sketches(
        Tables(spark, folder).lessons(), location
    )
    return population.active_typists(sketches)


def lesson_vs_recent_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each incoming lesson with the typist's latest rolling speed before that day."""
    tables = Tables(spark, folder)
    return trends.compare_to_rolling_speed(tables.read("lesson_feed"), tables.lessons())
