"""Test reading JSON exports. The corrupt files here are synthetic."""

import json
import os
import random

import pytest

from keycadence.plans.importing import import_latest
from keycadence.sources.exports import (
    summarize_exports,
    explode_key_rows,
    explode_lessons,
    parse_exports,
)
from keycadence.sources.uploads import read_export_files
from tests import sample
from tests.support import make_export_files, values

BODIES_BY_STATUS = {
    "missing": [None],
    "malformed": [
        "",
        " ",
        "<html>",
        "[{}",
        "[] junk",
        "[]]",
        "[]]}",
        "[],[]",
        '[], "more": 1',
        '[]], "parts": [[], []',
        "[{},]",
        "[{'layout': 1}]",
        '[{"speed": NaN}]',
        '[{"other": 01}]',
        '[{"other": "a\tb"}]',
        "\N{BYTE ORDER MARK}[]",
    ],
    "not_array": ["{}", '{"lessons": []}', "null", '"[]"', "12"],
    "mistyped": [
        "[1]",
        "[null]",
        "[[]]",
        '[{"timeStamp": 5}]',
        '[{"layout": ["en-us"]}]',
        '[{"length": 12.0}]',
        '[{"time": "12"}]',
        '[{"errors": 9223372036854775808}]',
        '[{"speed": "NaN"}]',
        '[{"speed": true}]',
        '[{"histogram": {}}]',
        '[{"histogram": [null]}]',
        '[{"histogram": [{"timeToType": 12.5}]}]',
    ],
    "ok": [
        " [\r\n] ",
        "[{}]",
        '[{"timeStamp": null, "speed": null, "histogram": null}]',
        '[{"Length": "x", "client": {"refused": 1}, "speed": 2e2}]',
        '[{"histogram": [{"codePoint": {"any": "thing"}}]}]',
        '[{"histogram": [{"codePoint": {"a": 1, "a": 2}}, {"codePoint" : [{"a": 1, "a": 2}]}]}]',
    ],
}


def get_expected_status(body: str) -> str:
    def has_valid_types(record, field_names: str, *allowed_types: type) -> bool:
        return all(
            record.get(name) is None or type(record[name]) in allowed_types
            for name in field_names.split()
        )

    def is_valid_entry(entry) -> bool:
        return isinstance(entry, dict) and has_valid_types(
            entry, "hitCount missCount timeToType", int
        )

    def is_valid_lesson(lesson) -> bool:
        return (
            isinstance(lesson, dict)
            and has_valid_types(lesson, "timeStamp layout textType", str)
            and has_valid_types(lesson, "length time errors", int)
            and has_valid_types(lesson, "speed", int, float)
            and has_valid_types(lesson, "histogram", list)
            and all(map(is_valid_entry, lesson.get("histogram") or []))
        )

    try:
        document = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(document, list):
        return "not_array"
    return "ok" if all(map(is_valid_lesson, document)) else "mistyped"


def get_spark_statuses(spark, bodies) -> dict:
    summary_df = summarize_exports(
        make_export_files(spark, *((1, body) for body in bodies))
    )
    return {
        bodies[export_id]: status
        for export_id, status in values(summary_df, "export_id", "status")
    }


def test_exports_get_expected_validation_status(spark):
    expected = {
        body: status for status, bodies in BODIES_BY_STATUS.items() for body in bodies
    }
    assert get_spark_statuses(spark, list(expected)) == expected


def test_fuzzed_export_statuses_match_python_reference(spark):
    rng = random.Random(1)
    valid_json = json.dumps(sample.LESSONS[1:3])
    bodies = []
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        inserted = "".join(rng.choices('[]{},:"\\ \n.-e01', k=rng.randrange(3)))
        bodies.append(
            valid_json[:pos] + inserted + valid_json[pos + rng.randrange(3) :]
        )
    expected = {body: get_expected_status(body) for body in bodies}
    assert set(expected.values()) >= {"ok", "malformed", "mistyped"}
    assert get_spark_statuses(spark, bodies) == expected


def test_rows_with_invalid_code_points_are_retained(spark):
    raw_code_points = [
        97,
        8364,
        128512,
        "97",
        97.0,
        97.5,
        True,
        None,
        -1,
        55296,
        1114112,
        2**63,
    ]
    lesson = sample.lesson(
        "stamp", *(sample.entry(code_point, 1, 0) for code_point in raw_code_points)
    )
    key_rows_df = explode_key_rows(
        explode_lessons(parse_exports(make_export_files(spark, (1, [lesson]))))
    )
    _, code_points, keys = zip(
        *values(key_rows_df, "entry_no", "code_point", "key_char")
    )
    assert code_points == (97, 8364, 128512, *[None] * 5, -1, 55296, 1114112, None)
    assert keys == ("a", "€", "😀", *[None] * 9)


def test_parsing_preserves_values(spark):
    rng = random.Random(2)
    speeds = [rng.random() * 10 ** rng.randint(-30, 30) for _ in range(500)]
    time_stamp = ' "\\\n😀'
    export_df = make_export_files(
        spark, (1, [sample.lesson(time_stamp, speed=speed) for speed in speeds])
    )
    lessons_df = explode_lessons(parse_exports(export_df))
    assert values(lessons_df, "speed") == sorted(speeds)
    assert set(values(lessons_df, "time_stamp")) == {time_stamp}


def test_reads_files_from_user_id_partitions(spark, tmp_path):
    bodies = {7: json.dumps(sample.LESSONS).encode(), 8: b'["\xff"]'}
    for user_id, body in bodies.items():
        (tmp_path / f"user_id={user_id}").mkdir()
        (tmp_path / f"user_id={user_id}/export.json").write_bytes(body)
        os.utime(tmp_path / f"user_id={user_id}/export.json", (0, 86_400))
    files_df = read_export_files(spark, str(tmp_path))
    assert values(summarize_exports(files_df), "user_id", "status") == [
        (7, "ok"),
        (8, "malformed"),
    ]
    assert {str(time) for time in values(files_df, "uploaded_at")} == {
        "1970-01-02 00:00:00"
    }


def test_empty_latest_upload_is_rejected_without_fallback_to_older_upload(
    spark, store, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for mtime, text in enumerate([json.dumps(sample.LESSONS), ""], 1):
        (tmp_path / f"inbox/{mtime}.json").write_text(text)
        os.utime(tmp_path / f"inbox/{mtime}.json", (0, mtime))
    result_df = import_latest(
        store, read_export_files(spark, f"{tmp_path}/inbox", user_id=7)
    )
    assert values(result_df, "status", "validity") == [("rejected", "malformed")]
    assert store.lessons().isEmpty()


def test_read_requires_existing_path_and_user_id(spark, tmp_path):
    path = tmp_path / "export.json"
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_export_files(spark, str(path), user_id=3)
    path.write_text("[]")
    assert values(read_export_files(spark, str(path), user_id=3), "user_id") == [3]
    with pytest.raises(Exception, match="no user_id"):
        read_export_files(spark, str(path)).collect()
