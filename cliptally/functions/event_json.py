"""Serialize and parse event JSON. Input is always parsed against a schema, never evaluated.

`from_json` alone is too permissive to detect malformed JSON: it ignores trailing content after the
first value, keeps nulls in an array of objects, accepts `+INF` as a number, and may read past a
syntax error inside a field. `parse_events` checks for these cases, so malformed input yields no
events. The literals `NaN`, `Infinity` and `-Infinity`, which common JSON writers produce, are
accepted and read as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cliptally.functions.numbers import finite_or_null
from cliptally.schemas import (
    EVENT_SCHEMA,
    EVENT_FIELDS,
    LONG,
    NUMERIC_EVENT_FIELDS,
    TEXT,
    build_schema,
)

_JSON_WHITE_SPACE = " \t\n\r"
_END_SENTINEL = "cliptally_end_of_text"
_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}

# Matches the Python repr of None, booleans and non-finite floats.
_PYTHON_LITERAL_PATTERN = r"(?:None|True|False|nan|-?inf)\b"
_QUOTED_STRING_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""


def event_fields(
    event: Column | None = None, fields: Sequence[str] = EVENT_FIELDS
) -> list[Column]:
    """Select fields from a struct column or the row itself, with NaN and infinities as null."""
    columns = {name: F.col(name) if event is None else event[name] for name in fields}
    return [
        (finite_or_null(column) if name in NUMERIC_EVENT_FIELDS else column).alias(name)
        for name, column in columns.items()
    ]


def event_json() -> Column:
    """Serialize the row's event as a strict single-line JSON object, omitting null fields."""
    return F.to_json(F.struct(*event_fields()), _IGNORE_NULLS_OPTIONS)


def event_list_json() -> Column:
    """Aggregate events into a JSON array of `event_json` objects. Group size must be bounded."""
    return F.to_json(F.collect_list(F.struct(*event_fields())), _IGNORE_NULLS_OPTIONS)


def parse_events(text: Column, fields: Sequence[str] = EVENT_FIELDS) -> Column:
    """Parse events if `text` is exactly one JSON object or array of objects; otherwise return null.

    Single quotes are allowed. Unknown fields are ignored; missing and mistyped ones are null.
    Only `fields` are converted, so requesting fewer is faster. Read the elements of the result
    with `event_fields`.
    """
    is_object = _starts_with_object(text)
    wrapped = _wrap_with_sentinel(text, is_object)
    element_schema = build_schema(
        StructType([EVENT_SCHEMA[name] for name in fields]), **{_END_SENTINEL: LONG}
    )

    def extract_events_if_valid(parsed: Column) -> Column:
        arrays = parsed["lists"]
        events = F.get(arrays, 0)
        # The corrupt record column `fault` is set on a type mismatch or a syntax error. Only then
        # is the text parsed again, with an empty schema, so that only syntax errors are reported.
        is_well_formed = (
            parsed["fault"].isNull()
            | _parse_json(wrapped, build_schema())["fault"].isNull()
        )
        is_valid = (
            (F.size(arrays) == 2)
            & (F.get(F.get(arrays, 1), 0)[_END_SENTINEL] == F.xxhash64(text))
            & ((F.size(events) == 1) | ~is_object)
            & F.forall(events, lambda event: event.isNotNull())
            & is_well_formed
            & ~_has_nonstandard_infinity(text)
        )
        return F.when(is_valid, events)

    # Bind the parsed value to a lambda variable via a one-element array so it is evaluated once.
    parsed = _parse_json(
        wrapped, build_schema(lists=ArrayType(ArrayType(element_schema)))
    )
    return F.get(F.transform(F.array(parsed), extract_events_if_valid), 0)


def parse_event(text: Column) -> Column:
    """Parse an event if `text` is exactly one JSON object; otherwise return null."""
    return F.when(_starts_with_object(text), F.get(parse_events(text), 0))


def replace_python_literals_with_null(text: Column) -> Column:
    """Replace unquoted Python literals (None, True, False, nan and inf) with `null`."""
    # Each match starts where the last one ended, so a match never starts inside a string.
    pattern = rf"""(?s)\G((?:{_QUOTED_STRING_PATTERN}|(?!{_PYTHON_LITERAL_PATTERN})[^'"])*+){_PYTHON_LITERAL_PATTERN}"""
    return F.regexp_replace(text, pattern, "$1null")


def _starts_with_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(_JSON_WHITE_SPACE)).startswith("{")


def _wrap_with_sentinel(text: Column, is_object: Column) -> Column:
    """Wrap `text` with an end sentinel that is parsed only if there is no trailing content.

    The sentinel contains a hash of the entire input, so the input cannot spoof it.
    """
    json_array = F.when(is_object, F.concat(F.lit("["), text, F.lit("]"))).otherwise(
        text
    )
    sentinel = (
        F.lit(f',[{{"{_END_SENTINEL}":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]"),
    )
    return F.concat(F.lit('{"lists":['), json_array, *sentinel, F.lit("]}"))


def _has_nonstandard_infinity(text: Column) -> Column:
    """Check whether `+INF`, `-INF` or `+Infinity` appears outside quoted strings."""
    pattern = rf"""(?s)\A(?:{_QUOTED_STRING_PATTERN}|(?!\+I|-INF)[^'"])*+(?:\+I|-INF)"""
    return (text.contains("+I") | text.contains("-INF")) & text.rlike(pattern)


def _parse_json(text: Column, schema: StructType) -> Column:
    return F.from_json(
        text, build_schema(schema, fault=TEXT), {"columnNameOfCorruptRecord": "fault"}
    )
