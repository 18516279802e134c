"""Check queries against hand-computed results on small inputs with ties, null keys and unmatched keys."""

import json
from datetime import date, datetime, timezone

import pytest

from cliptally.operators import reports
from cliptally.plans.catalog import QUERIES
from cliptally.plans.inputs import read_event_log, read_stored_totals
from tests.awkward_tables import write_standard_tables
from tests.support import DAY, HOUR, INF, NAN, NEW_YEAR, as_object, to_multiset

NOON = NEW_YEAR + 12 * HOUR
LATE = NEW_YEAR + 23 * HOUR

# Publishers a and b tie with two events each, and c has one event with a null ID. Event ID e1 is duplicated.
LOG = [
    (1, "x", "IT", "e1", "b", 1.0, NOON),
    (1, "x", "IT", "e2", "a", 2.0, NOON),
    (1, "z", "JP", "e3", None, 4.0, NOON),
    (2, "y", "JP", "e1", "a", 8.0, LATE),
    (3, "x", None, "e4", "b", NAN, None),
    (3, None, "IT", None, "c", 16.0, NOON),
]


def document(publisher_ids, clip_sets, view_counts):
    return {
        "viewable_time_sum_per_publisher": [
            {"publisher_id": publisher_id} for publisher_id in publisher_ids
        ],
        "unique_clips_count_per_publisher": [
            {"publisher_id": publisher_id, "unique_clips": clips}
            for publisher_id, clips in clip_sets
        ],
        "clips_count_per_country_day_night": [
            {"count": count} for count in view_counts
        ],
    }


def make_message(message_id, *timestamps):
    events = [{"timestamp": timestamp} for timestamp in timestamps]
    return message_id, datetime(2024, 1, 2, tzinfo=timezone.utc), json.dumps(events)


TABLES = {
    "view_events": LOG,
    "stored_viewable_time": [("a", 1.0), ("c", INF)],
    "stored_publisher_counts": [("a", -1), ("c", 2), ("d", 2)],
    "stored_unique_clips": [("a", ["x", "w"], 2), ("d", ["v", None, "v"], 3)],
    "keyed_events": [
        ("e1", json.dumps(as_object(LOG[0][1:]))),
        ("e2", '{"clip": "x"}'),
        # Synthetic test value: the JSON is intentionally truncated.
        ("e3", '{"clip": '),
        ("e9", "{}"),
    ],
    "channel_messages": [
        make_message(1, NOON, LATE + 0.5, None),
        make_message(2, NOON, NEW_YEAR + DAY + 5),
        make_message(3),
    ],
    "snapshot_archive": [
        (10, 1, document(["a", "b"], [("a", ["x", "q"])], [3, 4]), 0.0),
        (20, 2, None, 0.0),
        (
            30,
            1,
            document(["a", "e", None], [("a", ["x"]), ("e", None), (None, ["n"])], [9]),
            0.0,
        ),
    ],
}

EXPECTED = {
    "top_publishers_per_batch": [
        (1, 1, "a", 1),
        (1, 2, "b", 1),
        (2, 1, "a", 1),
        (3, 1, "b", 1),
        (3, 2, "c", 0),
    ],
    "union_clip_sets": [("a", "q,w,x", 3, 1), ("d", "v", 1, 0), ("e", "", 0, 0)],
    "publisher_scorecard": [
        ("a", 10.0, 2, 2, 1, 1, 1, 0.5, 0.5),
        ("b", 1.0, 2, 1, 1, 0, 2, 0.5, 1.0),
        ("c", 16.0, 0, 0, 1, 0, 3, 0.0, 1.0),
    ],
    "leaderboard_movement": [
        ("a", -1, 1, 3, 4, "stayed"),
        ("b", None, 2, None, 1, "entered"),
        ("c", 2, 2, 1, 2, "stayed"),
        ("d", 2, 2, 2, 3, "stayed"),
    ],
    "leaderboard_cut_audit": [
        ("a", 2, 1, 2, 2, 1),
        ("b", 2, 2, 2, 2, 2),
        ("c", 0, 3, 1, 0, 3),
    ],
    "clip_turnover_by_publisher": [
        ("a", 1, 1, 1, 1),
        ("b", 1, 0, 0, 2),
        ("c", 0, 0, 0, 0),
        ("d", 0, 0, 1, 0),
    ],
    "top_publishers_by_country_day_night": [
        ("IT", "day", 1, "a", 1, 2.0, 1),
        ("IT", "day", 2, "b", 1, 1.0, 1),
        ("IT", "day", 3, "c", 0, 16.0, 0),
        ("JP", "night", 1, "a", 1, 8.0, 1),
    ],
    "statistics_by_all_groupings": [
        ("total", "*", "*", "*", 6, 31.0, 5, 3),
        ("publisher_id", "a", "*", "*", 2, 10.0, 2, 2),
        ("publisher_id", "b", "*", "*", 2, 1.0, 2, 1),
        ("publisher_id", "c", "*", "*", 1, 16.0, 0, 0),
        ("country", "*", "IT", "*", 3, 19.0, 2, 1),
        ("country", "*", "JP", "*", 2, 12.0, 2, 2),
        ("daynight", "*", "*", "day", 4, 23.0, 3, 2),
        ("daynight", "*", "*", "night", 1, 8.0, 1, 1),
        ("publisher_id,country", "a", "IT", "*", 1, 2.0, 1, 1),
        ("publisher_id,country", "a", "JP", "*", 1, 8.0, 1, 1),
        ("publisher_id,country", "b", "IT", "*", 1, 1.0, 1, 1),
        ("publisher_id,country", "c", "IT", "*", 1, 16.0, 0, 0),
        ("publisher_id,daynight", "a", "*", "day", 1, 2.0, 1, 1),
        ("publisher_id,daynight", "a", "*", "night", 1, 8.0, 1, 1),
        ("publisher_id,daynight", "b", "*", "day", 1, 1.0, 1, 1),
        ("publisher_id,daynight", "c", "*", "day", 1, 16.0, 0, 0),
        ("country,daynight", "*", "IT", "day", 3, 19.0, 2, 1),
        ("country,daynight", "*", "JP", "day", 1, 4.0, 1, 1),
        ("country,daynight", "*", "JP", "night", 1, 8.0, 1, 1),
        ("publisher_id,country,daynight", "a", "IT", "day", 1, 2.0, 1, 1),
        ("publisher_id,country,daynight", "a", "JP", "night", 1, 8.0, 1, 1),
        ("publisher_id,country,daynight", "b", "IT", "day", 1, 1.0, 1, 1),
        ("publisher_id,country,daynight", "c", "IT", "day", 1, 16.0, 0, 0),
    ],
    "statistics_without_repeats": [
        ("a", 2, 10.0, 2, 10.0),
        ("b", 2, 1.0, 1, 0.0),
        ("c", 0, 16.0, 0, 16.0),
    ],
    "reconcile_keyed_store": [
        ("e1", "same", 2),
        ("e2", "different", 1),
        ("e3", "unreadable", 1),
        ("e4", "log_only", 1),
        ("e9", "store_only", 0),
    ],
    "event_lateness": [
        (date(2024, 1, 2), date(2024, 1, 1), 3, 2, HOUR, 12 * HOUR),
        (date(2024, 1, 2), date(2024, 1, 2), 1, 1, -5, -5),
    ],
    "snapshot_changes": [
        (10, 1, None, 2, 0, 2, 0, 7, False),
        (20, 2, None, 0, 0, 0, 0, 0, False),
        (30, 1, 10, 1, 1, 0, 1, 2, True),
    ],
    "validate_stored_totals": [
        ("a", "negative_count"),
        ("c", "no_clip_list"),
        ("c", "viewable_time_not_finite"),
        ("d", "no_viewable_time"),
        ("d", "null_or_repeated_clips"),
        ("d", "stale_clip_count"),
    ],
    "views_day_night_on_local_clocks": [
        ("IT", "Europe/Rome", "day", 3),
        ("JP", "Asia/Tokyo", "day", 1),
        ("JP", "Asia/Tokyo", "night", 1),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_standard_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(spark, folder, name):
    assert to_multiset(QUERIES[name](spark, folder)) == to_multiset(EXPECTED[name])


def test_leaderboard_movement_breaks_ties_at_top_n_cutoff(spark, folder):
    stored_counts_df = read_stored_totals(spark, folder).publisher_counts
    assert to_multiset(
        reports.leaderboard_movement(
            stored_counts_df, read_event_log(spark, folder), n=2
        )
    ) == to_multiset(
        [
            ("b", None, 2, None, 1, "entered"),
            ("c", 2, 2, 1, 2, "stayed"),
            ("d", 2, 2, 2, 3, "left"),
        ]
    )


def test_per_batch_truncation_undercounts_publisher_that_loses_tiebreak(spark, folder):
    assert to_multiset(
        reports.leaderboard_cut_audit(read_event_log(spark, folder), n=1)
    ) == to_multiset([("a", 2, 1, 2, 2, 1), ("b", 2, 2, 1, 1, 2)])
