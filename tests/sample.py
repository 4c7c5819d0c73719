"""Four sample lessons for one user, small enough to verify every metric by hand."""


def entry(code_point, hits, misses, latency=None) -> dict:
    return {
        "codePoint": code_point,
        "hitCount": hits,
        "missCount": misses,
        "timeToType": latency,
    }


def lesson(time_stamp, *histogram, length=100, errors=0, speed=200) -> dict:
    return {
        "timeStamp": time_stamp,
        "layout": "en-us",
        "textType": "natural",
        "length": length,
        "time": 30_000,
        "errors": errors,
        "speed": speed,
        "histogram": list(histogram),
    }


LESSONS = [
    lesson(
        "2025-01-01T10:00:00.000Z",
        entry(ord("a"), 150, 10, 100),
        entry(ord("b"), 40, 10, 300),
        entry(ord(" "), 200, 0, 80),
        errors=5,
    ),
    lesson(
        "2025-01-01T23:59:59.000Z",
        entry(ord("a"), 38, 2, 200),
        entry(ord("€"), 0, 1, 0),
        length=300,
        errors=3,
        speed=300,
    ),
    lesson("2025-01-02T00:00:00.000Z", length=0, speed=0),
    lesson(
        "2025-02-15T08:00:00.000Z",
        entry(ord("b"), 149, 0, 100),
        entry(ord('"'), 0, 0),
        entry(-1, 5, 0, 50),
        length=200,
        speed=400,
    ),
]
STAMPS = [record["timeStamp"] for record in LESSONS]
