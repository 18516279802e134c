"""Small versions of the standard tables, populated with edge-case values.

All data is synthetic, including the deliberately malformed messages and lines.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from cliptally.sources.tables import TABLE_SCHEMAS
from tests.support import (
    DAY,
    HOUR,
    INF,
    NAN,
    NEW_YEAR,
    as_object,
    nullify_non_finite,
    write_rows,
)

UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"

# U+FF17 sorts before U+1F3AC in UTF-8 but after it in UTF-16.
PUBLISHERS = [
    None,
    "",
    " ",
    "*",
    "07",
    "7",
    "007",
    "07 ",
    "a,b",
    "A",
    "a",
    "７",
    "\U0001f3ac",
]
PUBLISHERS += [f"{number}" for number in range(10, 16)]
CLIPS = [
    None,
    "",
    ",",
    "0001",
    "1",
    "1\n",
    "démo",
    "démo",
    "７",
    "\U0001f3ac",
    "'\"\\",
]
COUNTRIES = [None, "", "*", "IT", "IT", "it", "IT ", "US", "None"]
EVENT_IDS = [
    None,
    "",
    UUID,
    UUID.upper(),
    f"{UUID}\n",
    *(f"e{number}" for number in range(40)),
]
TIMES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    0.1,
    29.9,
    29.95,
    -4.973,
    0.1234567,
    3_600.0,
    2.5e13,
]
TIMESTAMPS = [None, NAN, INF, -INF, 0.0, -0.5, NEW_YEAR * 1000, 1e300]
TIMESTAMPS += [
    -62_135_596_800.0,
    -62_135_596_800.5,
    253_402_300_799.5,
    253_402_300_800.0,
]
TIMESTAMPS += [
    NEW_YEAR + day * DAY + hour * HOUR + offset
    for day in (0, 6, 7, 90)
    for hour in (0, 5, 7, 19)
    for offset in (0, -0.000001)
]

# Each payload is either valid JSON (apart from its quoting) or unambiguously malformed.
EDGE_CASE_TEXTS = [
    *[
        "",
        "  ",
        "\t",
        "1",
        "007",
        " 1",
        "1+1",
        "-1",
        "null",
        "true",
        '"events"',
        "# note",
    ],
    *[
        "[]",
        " [ \n ] ",
        "{}",
        "[{}, {}]",
        "[1, 2]",
        "[null]",
        "[[{}]]",
        "[{}, 1]",
        "[{}, null]",
    ],
    *[
        "[{",
        '[{"clip": "1"}',
        '{"clip": "1"}}',
        "{} {}",
        "{}, {}",
        "[{}] x",
        "[{}], [{}]",
    ],
    "[{'clip': None, 'publisher_id': '07'}]",
    "{'clip': [None], 'publisher_id': '07'}",
    "{'clip': 'None', 'publisher_id': 7, 'event_id': 'it\\'s \"x\"', 'timestamp': 5}",
    '{"viewable_time": "7.5", "timestamp": "NaN", "publisher_id": "07", "event_id": "e1"}',
    '{"viewable_time": {"clip": "x"}, "timestamp": true, "Clip": "y", "player": {"clip": "]"}}',
    '\n {"clip": "\\u00e9\\n\\\\", "publisher_id": "07", "viewable_time": 1e1} ',
]

_rng = random.Random(7)
_pick = _rng.choice


def _random_event():
    return tuple(
        map(_pick, (CLIPS, COUNTRIES, EVENT_IDS, PUBLISHERS, TIMES, TIMESTAMPS))
    )


def _make_event_object(row=None):
    return as_object(nullify_non_finite([row or _random_event()])[0])


def _random_list(factory, max_length):
    return [factory() for _ in range(_rng.randint(0, max_length))]


def _maybe_null(value):
    return value if _rng.random() < 0.85 else None


def _random_entries(**field_factories):
    def random_entry():
        return _maybe_null(
            {name: factory() for name, factory in field_factories.items()}
        )

    return _maybe_null(_random_list(random_entry, 6))


def _random_statistics():
    def random_publisher():
        return _pick(PUBLISHERS[:8])

    def random_count():
        return _maybe_null(_rng.randint(0, 3))

    top_publishers = _random_entries(publisher_id=random_publisher, count=random_count)
    publisher_ids = [
        entry["publisher_id"]
        for entry in top_publishers or []
        if entry and entry["publisher_id"]
    ]
    return {
        "viewable_time_sum_per_publisher": _random_entries(
            publisher_id=random_publisher, viewable_time=lambda: _pick(TIMES)
        ),
        "top_n_publisher_by_count": _maybe_null(
            {"data": top_publishers, "publishers": _maybe_null(",".join(publisher_ids))}
        ),
        "unique_clips_count_per_publisher": _random_entries(
            publisher_id=random_publisher,
            unique_clips=lambda: _maybe_null(_random_list(lambda: _pick(CLIPS), 4)),
            unique_clips_count=random_count,
        ),
        "clips_count_per_country_day_night": _random_entries(
            country=lambda: _pick(COUNTRIES),
            daynight=lambda: _pick(["day", "night", "Day", None]),
            count=random_count,
        ),
    }


def _tables():
    events = [(_pick([-5, 0, 3, 4, 900, 2**40]), *_random_event()) for _ in range(400)]
    events += events[:40] + [(7, *row[1:]) for row in events[40:60]]
    events += [
        (-9, *[None] * 6),
        (5, *[None] * 6),
        (4, None, None, None, "silent", None, None),
    ]

    payloads = [
        None,
        *EDGE_CASE_TEXTS,
        *(json.dumps(_random_list(_make_event_object, 12)) for _ in range(30)),
    ]
    _rng.shuffle(payloads)
    start = datetime(2024, 1, 1, 23, 59, 59, 999_999, timezone.utc)
    messages = [
        (3 * n, start + timedelta(minutes=20 * n), text)
        for n, text in enumerate(payloads)
    ]
    messages.append((-1, start - timedelta(days=20_000), None))

    lines = [
        *EDGE_CASE_TEXTS,
        *(json.dumps(_make_event_object()) for _ in range(20)),
    ] * 2
    keyed_events = {
        row[3]: json.dumps(_make_event_object(row[1:]))
        for row in events[:25]
        if row[3] is not None
    }
    keyed_events |= {f"e{n}": json.dumps(_make_event_object()) for n in range(30, 45)}
    keyed_events |= {
        f"e{n}": text for n, text in enumerate(EDGE_CASE_TEXTS, start=36) if n % 9
    }

    publisher_ids = [publisher for publisher in PUBLISHERS if publisher is not None]
    return {
        "view_events": events,
        "channel_messages": messages,
        "event_lines": [(_pick(["a.jsonl", "b c.jsonl"]), line) for line in lines],
        "keyed_events": list(keyed_events.items()),
        "stored_viewable_time": [
            (key, _pick(TIMES[1:])) for key in [*publisher_ids[::2], "only-time"]
        ],
        "stored_publisher_counts": [
            (key, _pick([0, 5, 30])) for key in [*publisher_ids[4:], "only-count"]
        ],
        "stored_unique_clips": [
            (key, _random_list(lambda: _pick(CLIPS), 8), 99)
            for key in [*publisher_ids[::3], "only-clips"]
        ]
        + [("no-clips", [], 1), ("null-clip", [None], 1)],
        "stored_country_counts": [
            ("IT", "day", 5),
            ("XD", "night", 0),
            ("US", "dusk", 2),
        ],
        "snapshot_archive": [
            (
                number**9,
                _pick([1, 1, 1, 2, 3, 4, 5, 6, 7, 8]),
                _maybe_null(_random_statistics()),
                NEW_YEAR,
            )
            for number in range(-5, 55)
        ],
    }


TABLES = _tables()


def write_standard_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write all standard tables as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)
