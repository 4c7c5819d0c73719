"""Small input tables with many edge cases. All data, including malformed records, is synthetic.

The data is skewed: one user has over a third of the rows. Speeds and timestamps use coarse
increments, so ties, duplicate timestamps and gaps of exactly thirty minutes are common. The dates
span a leap day, the forecast cutoffs and daylight saving time transitions.
"""

import json
import random
from datetime import datetime, timedelta

from keycadence.sources.archive import EXPORT_FIELD_NAMES
from tests.support import format_stamp

HOT_USER_ID = 1
OVERFLOW_USER_ID = 99
EDGE_CASE_STAMPS = (
    None,
    "",
    "2024-02-30T10:00:00.000Z",
    "2024-03-09T25:00:00.000Z",
    "2024-03-09T07:05:60.000Z",
    "2024-03-09T07:05:00Z",
    "2024-03-09T07:05:00.000Z\n",
    " 2024-03-09T07:05:00.000Z",
    "2024-3-9",
    "2024-03-10",
    "03/09/2024 07:05",
    "1969-12-31T23:59:59.999Z",
    "1970-01-01T00:00:00.000Z",
)
EDGE_CASE_KEYS = (
    None,
    "",
    "Space",
    " e",
    "e\N{COMBINING ACUTE ACCENT}",
    "\r\n",
    "null",
)
COMMON_CODE_POINTS = tuple(map(ord, "etaoin "))
RARE_CODE_POINTS = (
    *map(ord, 'A7,"\\#\t\n\rßΣ€😀'),
    0xA0,
    0xFEFF,
    None,
    -1,
    0xD800,
    0x110000,
)
LAYOUTS = ("en-us",) * 8 + ("de-de", "de-de", "EN-US", " en-us ", "", None, 'my, "own"')
PRACTICE_STARTS = (
    datetime(2023, 12, 25),
    datetime(2024, 2, 27),
    datetime(2024, 7, 24),
    datetime(2024, 8, 24),
)
SYNC_START = datetime(2024, 11, 2, 20)


class _TestDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(self, default, *edge_cases, share: float = 0.08):
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )

    def typist(self) -> int:
        return HOT_USER_ID if self.random.random() < 0.4 else self.random.randint(2, 12)

    def entry(self, code_point: int | None) -> dict:
        return {
            "code_point": code_point,
            "hit_count": self.mostly(self.random.randint(1, 40), None, 0, -1),
            "miss_count": self.mostly(self.random.choice((0, 0, 1, 3)), None, -1, 90),
            "time_to_type_ms": self.mostly(
                self.random.randrange(80, 400, 20), None, 0, -5, 60_000
            ),
        }

    def lesson(self, start: datetime, days: int) -> dict:
        rng = self.random
        timestamp = start + timedelta(
            days=rng.randrange(days),
            minutes=15 * rng.randrange(-6, 14),
            milliseconds=self.mostly(0, 1, 999),
        )
        code_points = rng.sample(COMMON_CODE_POINTS, 5) + rng.choices(
            RARE_CODE_POINTS, k=4
        )
        return {
            "time_stamp": self.mostly(format_stamp(timestamp), *EDGE_CASE_STAMPS),
            "layout": rng.choice(LAYOUTS),
            "text_type": self.mostly("natural", "code", "CODE", "", None, share=0.4),
            "length": self.mostly(rng.randint(50, 200), None, 0, -300),
            "time_ms": self.mostly(rng.choice((30_000, 600_000)), None, 0, -1),
            "errors": self.mostly(rng.randint(0, 9), None, 500),
            "speed": self.mostly(
                float(rng.randrange(150, 350, 10)), None, 0.0, -20.0, 9e4
            ),
            "histogram": self.mostly([self.entry(cp) for cp in code_points], None, []),
        }

    def key_char(self, code_point: int | None) -> str | None:
        is_valid = (
            code_point is not None
            and 0 <= code_point < 0x110000
            and code_point != 0xD800
        )
        return self.mostly(
            chr(code_point) if is_valid else None, *EDGE_CASE_KEYS, share=0.03
        )

    def stored(self) -> list[dict]:
        history = [
            {
                "user_id": self.typist(),
                **self.lesson(self.random.choice(PRACTICE_STARTS), 14),
            }
            for _ in range(700)
        ]
        history += self.random.sample(history, 20)
        for user_id in range(20, 26):
            shared = self.lesson(PRACTICE_STARTS[0], 9)
            history += [
                {**shared, "user_id": user_id},
                {**shared, "user_id": user_id + 1},
            ]
        timestamps = (None, "Invalid Date", "2036-01-01T00:00:00.000Z", "")
        for user_id, (timestamp, latency) in enumerate(
            zip(timestamps, (None, 0, 150, -5)), 30
        ):
            lesson = {
                **self.lesson(SYNC_START, 1),
                "user_id": user_id,
                "time_stamp": timestamp,
            }
            key_stats = {"hit_count": 200, "miss_count": 0, "time_to_type_ms": latency}
            entries = [
                {"code_point": code_point, **key_stats} for code_point in range(97, 123)
            ]
            history.append({**lesson, "histogram": entries})
        return history

    def export_body(self, lessons: list[dict]) -> str | None:
        def rename_fields(value):
            if isinstance(value, list):
                return [rename_fields(item) for item in value]
            if isinstance(value, dict):
                return {
                    EXPORT_FIELD_NAMES.get(k, k): rename_fields(v)
                    for k, v in value.items()
                }
            return value

        body = json.dumps(rename_fields(lessons), indent=self.mostly(None, 1))
        malformed_bodies = (
            None,
            "",
            body[:-3],
            body + "]",
            "{}",
            '[{"length": "12"}]',
            "[]",
        )
        return self.mostly(body, *malformed_bodies, share=0.2)

    def exports(self, history: list[dict]) -> list[tuple]:
        rows = []
        user_ids = [self.typist() for _ in range(30)] + [30, 30, 31, 32, 33, 40, 40, 41]
        for export_id, user_id in enumerate(user_ids):
            user_lessons = [
                lesson for lesson in history if lesson["user_id"] == user_id
            ]
            new_lessons = [
                self.lesson(start, 9) for start in (*PRACTICE_STARTS, *[SYNC_START] * 4)
            ]
            body = self.export_body(
                user_lessons[export_id % 3 :: 3] + new_lessons + new_lessons[-1:]
            )
            uploaded_at = SYNC_START + timedelta(minutes=30 * self.random.randrange(20))
            rows.append((export_id, user_id, uploaded_at, body))
        return rows

    def feed(self, history: list[dict]) -> list[dict]:
        payloads = [
            {"user_id": self.typist(), **self.lesson(SYNC_START, 2)} for _ in range(300)
        ]
        for lesson in self.random.sample(payloads, 20) + self.random.sample(
            history, 60
        ):
            late_lesson = self.lesson(PRACTICE_STARTS[1], 20)
            correction = {**late_lesson, "time_stamp": lesson["time_stamp"]}
            payloads.append(lesson | self.random.choice(({}, late_lesson, correction)))
        payloads.append(
            {**payloads[0], "user_id": 50, "histogram": [None, self.entry(97)]}
        )
        messages = [
            {
                "message_id": message_id,
                "received_at": SYNC_START
                + timedelta(minutes=15 * self.random.randrange(40)),
                **lesson,
            }
            for message_id, lesson in enumerate(payloads)
        ]
        return messages + self.random.sample(messages, 20)


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    generator = _TestDataGenerator(seed)
    history = generator.stored()
    lessons = [lesson for lesson in history if generator.mostly(True, False)]
    key_rows = [
        {**lesson, **entry, "key_char": generator.key_char(entry["code_point"])}
        for lesson in history
        if lesson["user_id"] >= 30 or generator.mostly(True, False)
        for entry in lesson["histogram"] or []
    ]

    def with_ids(rows: list[dict]) -> list[dict]:
        ids = generator.random.sample(range(1, 2 * len(rows)), len(rows))
        return [{**row, "id": row_id} for row, row_id in zip(rows, ids)]

    return {
        "lessons_raw": with_ids(lessons),
        "keystats_raw": with_ids(key_rows),
        "export_files": generator.exports(history),
        "lesson_feed": generator.feed(history),
        "layout_keys": [
            ("en-us", ord(" "), None, "thumb", "space"),
            ("en-us", ord("e"), "left", "middle", "upper"),
            ("en-us", ord("n"), "right", "index", "lower"),
            ("de-de", ord("e"), "left", "middle", "upper"),
            ("de-de", ord("ß"), "right", "little", "number"),
        ],
    }


def make_overflow_tables() -> dict[str, list]:
    """Generate the edge-case tables plus a user whose counts overflow int64 when summed."""
    tables = make_edge_case_tables()
    max_int64 = 2**63 - 1
    counts = dict.fromkeys(
        ("length", "time_ms", "errors", "hit_count", "miss_count"), max_int64
    )
    for name in ("lessons_raw", "keystats_raw"):
        rows = tables[name]
        rows += [
            row | counts | {"user_id": OVERFLOW_USER_ID, "id": -row["id"]}
            for row in rows[:200]
        ]
    return tables
