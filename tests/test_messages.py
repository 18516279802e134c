"""Test message decoding against Python's JSON parser. All malformed payloads are synthetic."""

import json
import math
import random
import re

from pyspark.sql import functions as F

from cliptally import schemas
from cliptally.jobs.quarantine import classify_and_quarantine_messages
from cliptally.operators import messages
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import (
    FIRST_BATCH,
    as_object,
    to_multiset,
    make_dataframe,
    explain_plan,
    write_rows,
)

QUOTED_STRING_PATTERN = re.compile(
    r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'""", re.DOTALL
)


def make_message_df(spark, texts):
    rows = list(enumerate(texts))
    return make_dataframe(
        spark, rows, schemas.build_schema(message_id=schemas.LONG, value=schemas.TEXT)
    )


def objects_in(text):
    """Parse a message into a list of objects with Python's JSON parser, or None if malformed."""

    def normalize_quotes(match):
        replacements = {'"': '\\"', "\\'": "'"}
        inner = re.sub(
            r'\\.|"', lambda token: replacements.get(token[0], token[0]), match[0][1:-1]
        )
        return f'"{inner}"'

    unclosed_quote = re.search("['\"]", QUOTED_STRING_PATTERN.sub("", text))
    if unclosed_quote:
        return None
    try:
        value = json.loads(QUOTED_STRING_PATTERN.sub(normalize_quotes, text))
    except ValueError:
        return None
    objects = [value] if isinstance(value, dict) else value
    is_valid = isinstance(objects, list) and all(
        isinstance(item, dict) for item in objects
    )
    return objects if is_valid else None


def corrupt_text(text, rng):
    tokens = [
        *"[]{},:\"'\\ \n1x",
        "None",
        "null",
        "[None]",
        '"clip"',
        "{}",
        "\\x",
        "]]}",
    ]
    for _ in range(rng.randint(1, 3)):
        start = rng.randrange(len(text) + 1)
        end = start + rng.choice([0, 0, 1, 1, 4, len(text)])
        text = text[:start] + rng.choice(["", *tokens]) + text[end:]
    return text


def test_both_quote_styles_decode_to_the_same_events(spark):
    objects = list(map(as_object, FIRST_BATCH))
    texts = [json.dumps(objects), json.dumps(objects, indent=2), repr(objects)]
    expected = [
        (n, position, *row)
        for n in range(3)
        for position, row in enumerate(FIRST_BATCH, 1)
    ]
    assert to_multiset(
        messages.decode_messages(make_message_df(spark, texts))
    ) == to_multiset(expected)


def test_type_mismatches_decode_to_null_without_rejecting_message(spark):
    text = """[{"clip": 12, "viewable_time": "7.5", "timestamp": "Infinity", "Country": "IT"},
               {"viewable_time": [1, {"clip": "inner"}], "timestamp": NaN, "event_id": "None"}]"""
    assert messages.decode_messages(make_message_df(spark, [text])).collect() == [
        (0, 1, "12", None, None, None, None, None),
        (0, 2, None, None, "None", None, None, None),
    ]


def test_rejects_forged_end_marker_and_unsupported_infinity_literals(spark):
    forged = '[{"clip":"1"}],[{"cliptally_end_of_text":%s}]]} junk'
    rejected = [
        forged % "true",
        forged % "0",
        '[{"x":+INF}]',
        "{'x':[-INF]}",
        '{"x":+Infinity}',
    ]
    accepted = [
        '{"x":"+INF","y":\'"-INF\'}',
        '{"x":NaN,"y":-Infinity,"timestamp":Infinity}',
    ]
    classified = messages.classify_messages(
        make_message_df(spark, rejected + accepted)
    ).collect()
    assert [row.status for row in classified] == ["rejected"] * 5 + ["data"] * 2


def test_decoding_fuzzed_payloads_matches_strict_parser(spark):
    rng = random.Random(3)
    valid_texts = [
        '[{"clip":"1","timestamp":2},{"country":"a\\"b","x":[{}],"timestamp":"3"}]',
        "{'event_id':'it\\'s','timestamp':1.5,'clip':[1]}",
    ]
    texts = EDGE_CASE_TEXTS + [
        corrupt_text(rng.choice(valid_texts), rng) for _ in range(30_000)
    ]

    def get_finite_timestamp(item):
        value = item.get("timestamp")
        return value if type(value) in (int, float) and math.isfinite(value) else None

    expected = [
        (texts[message_id], position, get_finite_timestamp(item))
        for message_id, objects in enumerate(map(objects_in, texts))
        for position, item in enumerate(objects or [], 1)
    ]
    decoded = messages.decode_messages(make_message_df(spark, texts)).collect()
    assert len(expected) > 1_000
    assert to_multiset(
        (texts[r.message_id], r.position, r.timestamp) for r in decoded
    ) == to_multiset(expected)


def test_quarantines_rejected_text_unchanged(spark, tmp_path):
    texts = [
        None,
        "1",
        " [ ] ",
        "{}",
        "[{}, {}]",
        "1\n",
        " [{'clip': None}]\n",
        "print(1)",
        "",
    ]
    output_path = str(tmp_path / "screened")
    classified_df = classify_and_quarantine_messages(
        make_message_df(spark, texts), output_path
    ).orderBy("message_id")
    assert classified_df.select("status", "event_count").collect() == [
        ("poll", 0),
        ("notice", 0),
        ("empty", 0),
        ("data", 1),
        ("data", 2),
        *[("rejected", 0)] * 4,
    ]
    quarantine_df = spark.read.parquet(f"{output_path}/status=rejected")
    assert to_multiset(
        quarantine_df.select("message_id", "rejected_text")
    ) == to_multiset(list(enumerate(texts))[5:])


def test_rejects_every_delivery_of_malformed_message(spark):
    valid_rows = [(1, None, text) for text in (None, "1", "[]", "{}", "[{}, {}]")]
    malformed_rows = [
        (1, None, "[{"),
        (1, None, "[{"),
        (2, None, ""),
        (None, None, "[{}, null]"),
    ]
    rejected_df = messages.get_rejected_messages(
        make_dataframe(spark, valid_rows + malformed_rows, schemas.MESSAGE_SCHEMA)
    )
    assert to_multiset(rejected_df) == to_multiset(
        (message_id, text) for message_id, _, text in malformed_rows
    )


def test_get_rejected_messages_preprocesses_and_parses_each_payload_once(
    spark, tmp_path
):
    rows = [(0, None, "[{}]\r"), (1, None, "[{\r")]
    raw_df = spark.read.parquet(
        write_rows(tmp_path / "log.parquet", rows, schemas.MESSAGE_SCHEMA)
    )
    rejected_df = messages.get_rejected_messages(
        raw_df.withColumn("value", F.rtrim("value", F.lit("\r")))
    )
    plan = explain_plan(rejected_df, "formatted")
    assert plan.count("rtrim(") == 1
    assert sum("from_json" in node for node in plan.split("\n\n")) == 1
    assert rejected_df.collect() == [(1, "[{")]


def test_repairs_only_unquoted_python_literals(spark):
    long_list = "[" + "{'clip': 'it\\'s', 'timestamp': 1.5}, " * 50_000
    cases = {
        "[{'clip': None, 'x': [True, False]}]": "[{'clip': null, 'x': [null, null]}]",
        "{'timestamp': nan, 'viewable_time': -inf}": "{'timestamp': null, 'viewable_time': null}",
        """{'a': ' None', "b'": None, 'c': 'nan'}""": """{'a': ' None', "b'": null, 'c': 'nan'}""",
        long_list + "{'clip': None}]": long_list + "{'clip': null}]",
    }
    cases |= {
        text: text
        for text in ["None", "[None]", "[{'clip': None}", "{'clip': Nones}", ""]
    }
    rejected_df = make_message_df(spark, cases).withColumnRenamed(
        "value", "rejected_text"
    )
    assert to_multiset(messages.repair_rejects(rejected_df)) == to_multiset(
        enumerate(cases.values())
    )


def test_reports_duplicates_only_for_messages_with_events(spark):
    texts = [
        "[{}, {}]",
        None,
        None,
        "[]",
        "[]",
        "[{",
        "[{",
        "[{}, {}]",
        "[{},{}]",
        "[{}, {}]",
    ]
    assert messages.repeated_messages(make_message_df(spark, texts)).collect() == [
        (0, 9, 3, 2, 4)
    ]
