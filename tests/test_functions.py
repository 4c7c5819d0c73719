"""Test timestamp, key and measure functions against Python's datetime and Unicode handling."""

import re
from datetime import date, datetime, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, try_divide

from keycadence.functions import measures, stamps, text
from tests.awkward import EDGE_CASE_STAMPS
from tests.support import make_df, collect_records, format_stamp

VALID_TIMESTAMP = "2024-02-29T07:05:59.120Z"


def is_parseable(pattern: str, parser, value: str | None) -> bool:
    try:
        return bool(re.fullmatch(pattern, value or "", re.ASCII) and parser(value))
    except ValueError:
        return False


def generate_mutated_timestamps() -> set[str | None]:
    """Mutate a valid timestamp by truncating it, extending it or replacing up to two characters."""
    chars = "09-+:.TZ \tx\N{ARABIC-INDIC DIGIT THREE}"
    variants = {
        *EDGE_CASE_STAMPS,
        "0000" + VALID_TIMESTAMP[4:],
        "0004" + VALID_TIMESTAMP[4:],
        VALID_TIMESTAMP[:20] + "UTCZ",
    }
    variants |= {VALID_TIMESTAMP[:length] for length in range(25)} | {
        VALID_TIMESTAMP + char for char in chars
    }
    for (i, j), (a, b) in product(
        combinations(range(len(VALID_TIMESTAMP)), 2), product(chars, repeat=2)
    ):
        mutated = VALID_TIMESTAMP[:i] + a + VALID_TIMESTAMP[i + 1 :]
        variants |= {mutated, mutated[:j] + b + mutated[j + 1 :]}
    return variants


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_validation_is_strict(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = make_df(
        spark,
        {"time_stamp": "string"},
        [(value,) for value in generate_mutated_timestamps()],
    )
    validated_df = df.repartition(4).select(
        "*", stamps.has_valid_date(), stamps.is_valid_timestamp()
    )
    for value, has_valid_date, is_valid_timestamp in validated_df.collect():
        assert has_valid_date == is_parseable(
            r"\d{4}-\d\d-\d\d", date.fromisoformat, value and value[:10]
        )
        pattern = r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d\.\d{3}Z"
        assert is_valid_timestamp == is_parseable(
            pattern, datetime.fromisoformat, value
        ), value


def test_timestamps_round_trip_in_any_time_zone(spark):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1582, 10, 10, 0, 0, 0, 10_000),
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
        datetime(2024, 3, 10, 2, 30, 0, 100_000),
        datetime(2024, 11, 3, 1, 30, 0, 1000),
        datetime(9999, 12, 31, 23, 59, 59, 999_000),
    ]
    df = make_df(
        spark,
        {"time_stamp": "string"},
        [(format_stamp(timestamp),) for timestamp in timestamps],
    )
    converted_df = df.withColumn("instant", stamps.parse_timestamp()).select(
        stamps.format_timestamp("instant"), stamps.epoch_ms(col("instant"))
    )
    assert converted_df.collect() == [
        (
            format_stamp(timestamp),
            (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1),
        )
        for timestamp in timestamps
    ]


def test_code_point_to_char_covers_full_unicode_range(spark):
    code_points = range(-2, 0x110002)
    chars = (
        spark.range(code_points.start, code_points.stop)
        .select(text.code_point_to_char("id"))
        .toArrow()[0]
    )
    expected = [
        chr(n) if 0 <= n < 0xD800 or 0xE000 <= n < 0x110000 else None
        for n in code_points
    ]
    assert chars.to_pylist() == expected


def test_character_classes_follow_unicode(spark):
    keys_by_class = {
        "lower": ["a", "ß", "ω"],
        "upper": ["A", "Σ"],
        "digit": ["7", "\N{ARABIC-INDIC DIGIT THREE}"],
        "symbol": [",", "\\", "€", "😀"],
        "space": [" ", "\t", "\n", "\r", "\N{NO-BREAK SPACE}"],
        "other": ["ab", "a\n", "\r\n", "\N{COMBINING ACUTE ACCENT}", "字", "\f"],
    }
    expected = [
        (key, char_class) for char_class, keys in keys_by_class.items() for key in keys
    ]
    df = make_df(spark, {"key": "string"}, expected)
    assert df.select("key", text.character_class()).collect() == expected


def test_rates_handle_null_and_non_positive_denominators(spark):
    df = make_df(
        spark,
        {"a": "bigint", "b": "bigint"},
        [(3, 2), (1, 0), (1, -4), (1, None), (None, 2)],
    )
    numerator, denominator = col("a"), col("b")
    rates = collect_records(
        df.select(
            measures.error_rate(numerator, denominator).alias("error"),
            measures.miss_rate(numerator, denominator).alias("miss"),
            measures.clip(try_divide(numerator, denominator)).alias("clipped"),
        )
    )
    assert [row["error"] for row in rates] == [1.5, None, None, None, 0]
    assert [row["miss"] for row in rates] == [1.5, 0, 0, 0, None]
    assert [row["clipped"] for row in rates] == [1, None, 0, None, None]
