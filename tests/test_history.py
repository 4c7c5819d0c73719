"""Test CSV history parsing and loading against Python's csv module. Corrupt files are synthetic."""

import csv
import io
import math
import random
import re

import pytest

from keycadence import schemas
from keycadence.plans.bootstrap import validate_history, load_history
from keycadence.queries import ingest
from keycadence.sources.history import KEYSTATS_CSV, LESSONS_CSV, parse_history_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    collect_records,
    values,
)

FORMATS_BY_FILE_NAME = {
    csv_format.file_name: csv_format for csv_format in (LESSONS_CSV, KEYSTATS_CSV)
}
SPECIAL_CHARACTER_KEYS = [
    " ",
    "\t",
    "\n",
    "\r\n",
    '"',
    ",",
    "\\",
    '\\"',
    "#",
    "ß",
    "😀",
]


def parse_number(text: str, data_type: str):
    if text == "" or data_type == "string":
        return text or None
    pattern = r"[+-]?\d+(\.0+)?" if data_type == "bigint" else r"[-+.eE\d]+"
    if not re.fullmatch(pattern, text) or not math.isfinite(float(text)):
        raise ValueError(text)
    return int(text.partition(".")[0]) if data_type == "bigint" else float(text)


def parse_csv_with_python(file: dict) -> list[dict] | None:
    """Return the file's parsed records, or None if the file is invalid."""
    csv_format = FORMATS_BY_FILE_NAME[file["file_name"]]
    columns_by_header = {
        csv_format.header_name(column): column for column in csv_format.schema
    }
    buffer = io.StringIO(
        (file["body"] or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
    )
    try:
        header, *rows = filter(None, csv.reader(buffer, strict=True))
        columns = [columns_by_header.pop(name) for name in header]
        if any(len(row) > len(columns) for row in rows):
            return None
        return [
            file
            | {c: parse_number(v, csv_format.schema[c]) for c, v in zip(columns, row)}
            for row in rows
        ]
    except (csv.Error, KeyError, ValueError):
        return None


def build_expected_table(files_df, csv_format):
    matching_files = (
        file
        for file in collect_records(files_df)
        if file["file_name"] == csv_format.file_name
    )
    rows = [row for file in matching_files for row in parse_csv_with_python(file) or []]
    return make_arrow_table(
        {"file_id": "bigint", "user_id": "bigint", **csv_format.schema}, rows
    )


def history_files(spark, *files: tuple[str, str | None]):
    return make_df(
        spark,
        schemas.HISTORY_FILES,
        [(file_id, 1, *file) for file_id, file in enumerate(files)],
    )


def to_csv_text(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("query", "form"),
    [(ingest.read_lessons_csv, LESSONS_CSV), (ingest.read_keystats_csv, KEYSTATS_CSV)],
)
def test_csv_readers_match_python_parser(spark, typical, query, form):
    assert_same_rows(
        query(spark, typical.folder),
        build_expected_table(typical.read("history_files"), form),
    )


def test_bootstrap_status_and_row_counts_match_python_parser(spark, typical):
    rows_by_file_id = {
        file["file_id"]: parse_csv_with_python(file)
        for file in collect_records(typical.read("history_files"))
    }
    expected = sorted(
        (file_id, rows is None, len(rows or []))
        for file_id, rows in rows_by_file_id.items()
    )
    load_results = values(
        ingest.csv_bootstrap(spark, typical.folder), "file_id", "status", "rows_loaded"
    )
    validation_results = values(
        ingest.validate_history_files(spark, typical.folder),
        "file_id",
        "problem",
        "records",
    )
    assert [
        (file_id, status == "rejected", count)
        for file_id, status, count in load_results
    ] == expected
    assert [
        (file_id, problem is not None, count)
        for file_id, problem, count in validation_results
    ] == expected


def test_fuzzed_csv_matches_python_parser(spark):
    rng = random.Random(3)
    valid_csv = 'layout,errors,speed,timeStamp\n"a,""b""\nc",12.0,1.5e2,x\n,"-3",.5\n\nen-us,,7,""'
    bodies = []
    for _ in range(1500):
        offset = rng.randrange(len(valid_csv) + 1)
        inserted = "".join(rng.choices('"",,\n \\.0', k=rng.randrange(3)))
        mutated_csv = (
            valid_csv[:offset] + inserted + valid_csv[offset + rng.randrange(3) :]
        )
        bodies.append(mutated_csv.replace("\n", rng.choice(["\n", "\r\n"])))
    files_df = history_files(spark, *(("lessons.csv", body) for body in bodies))
    expected = build_expected_table(files_df, LESSONS_CSV)
    assert expected.num_rows > 1000
    assert_same_rows(parse_history_rows(files_df, LESSONS_CSV), expected)


def test_validation_reports_each_error_type(spark):
    cases = [
        ("lessons.csv", None, "no_header"),
        ("lessons.csv", "\N{BYTE ORDER MARK}\r\n\n", "no_header"),
        ("lessons.csv", "length;errors\n1;2", "unknown_column"),
        ("lessons.csv", "Length\n1", "unknown_column"),
        ("lessons.csv", "length,length\n1,1", "repeated_column"),
        ("lessons.csv", 'layout\n"en-us', "unclosed_quote"),
        ("lessons.csv", "length,errors\n1,2,", "long_record"),
        ("lessons.csv", "length\n1\n12.5", "mistyped"),
        ("lessons.csv", "length\n9223372036854775808", "mistyped"),
        ("lessons.csv", "speed\nNaN", "mistyped"),
        ("lessons.csv", "speed\n1e999", "mistyped"),
        ("notes.csv", "length\n1", "unknown_file"),
        ("keystats.csv", "key", None),
    ]
    validated_df = validate_history(history_files(spark, *(case[:2] for case in cases)))
    assert values(validated_df, "file_id", "problem") == [
        (file_id, case[2]) for file_id, case in enumerate(cases)
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_special_character_and_long_keys_round_trip(spark, quoting):
    keys = [*SPECIAL_CHARACTER_KEYS * 2000, '"x,' * 100_000]
    body = to_csv_text(
        [["key", "hitCount"], *([key, 1] for key in keys)], quoting=quoting
    )
    parsed_df = parse_history_rows(
        history_files(spark, ("keystats.csv", body)), KEYSTATS_CSV
    )
    assert values(parsed_df, "key_char") == sorted(keys)


def test_load_appends_valid_files_without_deduplicating(spark, store):
    files_df = history_files(
        spark,
        ("lessons.csv", "errors,timeStamp\n1,first\n2,second"),
        ("lessons.csv", "errors\n3\nmany"),
        ("keystats.csv", "timeStamp,key\nfirst, "),
    )
    for _ in range(2):
        assert load_history(store, files_df)[1:] == (2, 1)
    assert [errors for _, errors in values(store.lessons(), "id", "errors")] == [
        1,
        2,
        1,
        2,
    ]
    assert values(store.keystats(), "time_stamp", "key_char") == [("first", " ")] * 2
