"""DuckDB fragments shared by the reference SQL that defines each query's expected result.

The reference SQL is written for clarity and correctness rather than speed; no job runs it.
"""

IS_VALID_TIMESTAMP = '("timestamp" >= -62135596800 AND "timestamp" < 253402300800)'
EPOCH_SECOND = (
    f'CAST(floor(CASE WHEN {IS_VALID_TIMESTAMP} THEN "timestamp" END) AS BIGINT)'
)
EVENT_TIMESTAMP = f"make_timestamp({EPOCH_SECOND} * 1000000)"
EVENT_DATE = f"CAST({EVENT_TIMESTAMP} AS DATE)"
RECEIVED_DATE = "CAST(timezone('UTC', received_at) AS DATE)"
DAYNIGHT = f"""CASE WHEN hour({EVENT_TIMESTAMP}) BETWEEN 7 AND 18 THEN 'day'
                    WHEN {IS_VALID_TIMESTAMP} THEN 'night' END"""

TIME_SUM = "coalesce(fsum(viewable_time) FILTER (isfinite(viewable_time)), 0)"
CLIP_TEXT = "coalesce(string_agg(DISTINCT clip, ',' ORDER BY clip), '')"
ORDER_BY_RANK = "ORDER BY count DESC, publisher_id"
FIELDS = 'clip, country, event_id, publisher_id, viewable_time, "timestamp"'

PUBLISHER_EVENTS = "(FROM view_events WHERE publisher_id IS NOT NULL)"
PUBLISHER_COUNTS = f"""(
    SELECT publisher_id, count(event_id) AS count FROM {PUBLISHER_EVENTS} GROUP BY ALL)"""
BATCH_COUNTS = f"""(
    SELECT batch_id, publisher_id, count(event_id) AS count FROM {PUBLISHER_EVENTS} GROUP BY ALL)"""
COUNTRY_EVENTS = f"""(
    SELECT *, {DAYNIGHT} AS daynight
    FROM view_events WHERE country IS NOT NULL AND {IS_VALID_TIMESTAMP})"""

# Append a null so that unnest retains publishers with an empty clip list.
STORED_PAIRS = """(
    SELECT publisher_id, unnest(list_append(unique_clips, NULL)) AS clip
    FROM stored_unique_clips)"""

FINITE_EVENTS = """(
    SELECT clip, country, event_id, publisher_id,
           CASE WHEN isfinite(viewable_time) THEN viewable_time END AS viewable_time,
           CASE WHEN isfinite("timestamp") THEN "timestamp" END AS "timestamp"
    FROM view_events)"""
LATEST_EVENTS = f"""(
    FROM {FINITE_EVENTS} WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "timestamp" DESC NULLS LAST,
        viewable_time DESC NULLS LAST, clip DESC NULLS LAST, country DESC NULLS LAST,
        publisher_id DESC NULLS LAST) = 1)"""


def strict_json(text_col: str, unquoted: str = "token") -> str:
    """Build SQL that parses `text_col` as JSON, yielding null if it is malformed.

    Single-quoted strings are first converted to double-quoted ones. `unquoted` is a SQL expression
    that replaces each `token` outside string literals.
    """
    pattern = r"""(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|."""
    tokens = f"regexp_extract_all({text_col}, '{pattern}')"
    characters = r"""regexp_extract_all(token[2:-2], '(?s)[^\\"]+|\\.|.')"""
    escaped = r"""CASE part WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE part END"""
    requoted = (
        f"""'"' || array_to_string([{escaped} FOR part IN {characters}], '') || '"'"""
    )
    is_string = """length(token) > 1 AND token[1] IN ('"', '''')"""
    token = f"CASE WHEN {is_string} THEN {requoted} ELSE {unquoted} END"
    return f"TRY_CAST(array_to_string([{token} FOR token IN {tokens}], '') AS JSON)"


def json_fields(event_col: str) -> str:
    """Build a SELECT list that extracts the six event fields from the JSON object `event_col`."""
    string_fields = [
        f"{event_col} ->> '{name}' AS {name}"
        for name in ("clip", "country", "event_id", "publisher_id")
    ]
    numeric_fields = [
        f"""CASE WHEN json_type({event_col}, '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN TRY_CAST({event_col} ->> '{name}' AS DOUBLE) END AS "{name}" """
        for name in ("viewable_time", "timestamp")
    ]
    return ", ".join(string_fields + numeric_fields)


PARSED_MESSAGES = f"""(
    SELECT * EXCLUDE (parsed),
           CASE WHEN json_type(parsed) = 'OBJECT' THEN [parsed]
                WHEN json_type(parsed) = 'ARRAY'
                 AND list_has_all(['OBJECT'], json_type(parsed, '$[*]'))
                THEN json_extract(parsed, '$[*]') END AS objects
    FROM (SELECT *, {strict_json("value")} AS parsed FROM channel_messages))"""
MESSAGE_EVENTS = f"""(
    SELECT message_id, received_at, CAST(place AS INT) AS position, {json_fields("event")}
    FROM (SELECT message_id, received_at, unnest(objects) AS event,
                 generate_subscripts(objects, 1) AS place
          FROM {PARSED_MESSAGES}))"""


def snapshot_rows(relation: str, with_stored: bool = False) -> str:
    """Build SQL for a flat snapshot of the events in `relation`, optionally adding stored totals."""
    return f"""
    WITH source AS MATERIALIZED (FROM {relation}),
    publisher_parts AS (
        SELECT publisher_id, viewable_time, CAST(event_id IS NOT NULL AS BIGINT) AS count, clip
        FROM source
        UNION ALL BY NAME FROM stored_viewable_time WHERE {with_stored}
        UNION ALL BY NAME FROM stored_publisher_counts WHERE {with_stored}
        UNION ALL BY NAME FROM {STORED_PAIRS} WHERE {with_stored}),
    publishers AS (
        SELECT publisher_id, {TIME_SUM} AS viewable_time,
               CAST(coalesce(sum(count), 0) AS BIGINT) AS count,
               count(DISTINCT clip) AS unique_clips_count
        FROM publisher_parts WHERE publisher_id IS NOT NULL GROUP BY publisher_id),
    country_parts AS (
        SELECT country, {DAYNIGHT} AS daynight, 1 AS count
        FROM source WHERE country IS NOT NULL AND {IS_VALID_TIMESTAMP}
        UNION ALL FROM stored_country_counts WHERE {with_stored})
    SELECT 'publisher' AS grain, publisher_id AS id, 'all' AS daynight, viewable_time, count,
           unique_clips_count, CAST(CASE WHEN place <= 10 THEN place END AS INT) AS leader_rank
    FROM (SELECT *, row_number() OVER ({ORDER_BY_RANK}) AS place FROM publishers)
    UNION ALL
    SELECT 'country', country, daynight, NULL, CAST(sum(count) AS BIGINT), NULL, NULL
    FROM country_parts GROUP BY country, daynight
    """
