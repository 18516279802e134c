import json

import pytest

from cliptally.operators import ranking, statistics
from cliptally.sources.events import read_events
from tests.support import (
    FIRST_BATCH,
    NAN,
    SECOND_BATCH,
    as_object,
    to_multiset,
    make_event,
    make_dataframe,
)


@pytest.fixture(scope="module")
def events(spark):
    return make_dataframe(spark, FIRST_BATCH + SECOND_BATCH)


def test_viewable_time(events):
    assert to_multiset(statistics.viewable_time_by_publisher(events)) == to_multiset(
        [("01", 15.5), ("02", 34.2), ("03", 7.0)]
    )


def test_clip_sets(events):
    assert to_multiset(
        statistics.format_clip_sets(statistics.unique_clips_by_publisher(events))
    ) == to_multiset(
        [("01", "0001,0002", 2), ("02", "0001,0003,0006", 3), ("03", "0004,0005", 2)]
    )


def test_missing_labels_have_no_row_but_pivot_to_zero(events):
    views_df = statistics.views_by_country_day_night(events)
    assert views_df.filter("country = 'US'").collect() == [("US", "night", 2)]
    assert to_multiset(statistics.pivot_day_night(views_df)) == to_multiset(
        [("FR", 2, 1), ("IT", 3, 2), ("US", 0, 2)]
    )


@pytest.mark.parametrize(
    ("n", "text"), [(10, "02,01,03"), (2, "02,01"), (1, "02"), (0, "")]
)
def test_ranking_breaks_ties_by_lowest_publisher_id(events, n, text):
    counts_df = statistics.event_count_by_publisher(events)
    expected_leaderboard = [(1, "02", 4), (2, "01", 3), (3, "03", 3)]
    assert ranking.top_publishers(counts_df, n).collect() == expected_leaderboard[:n]
    assert ranking.build_leaderboard(counts_df, n).first().publishers == text


def test_negative_leaderboard_size_raises(events):
    with pytest.raises(ValueError, match="negative"):
        ranking.top_publishers(statistics.event_count_by_publisher(events), -1)


def test_missing_field_only_affects_dependent_statistics(spark):
    null_overrides = [
        {"clip": None},
        {"country": None},
        {"event_id": None},
        {"publisher_id": None},
    ]
    events_df = make_dataframe(
        spark,
        [
            make_event(**override)
            for override in [*null_overrides, {"time": NAN}, {"at": None}]
        ],
    )
    assert statistics.viewable_time_by_publisher(events_df).collect() == [("01", 4.0)]
    assert statistics.event_count_by_publisher(events_df).collect() == [("01", 4)]
    assert statistics.unique_clip_count_by_publisher(events_df).collect() == [("01", 1)]
    assert statistics.views_by_country_day_night(events_df).collect() == [
        ("IT", "night", 4)
    ]


def test_different_time_zone_relabels_views(spark):
    just_before_7am_df = make_dataframe(spark, FIRST_BATCH[:1])
    relabelled_df = statistics.views_relabelled_by_zone(
        just_before_7am_df, "Europe/Rome"
    )
    assert relabelled_df.collect() == [("IT", "day", 1, 1)]


def test_projection_drops_extra_fields_and_adds_missing_ones(spark):
    raw_df = spark.sql("SELECT 'x' AS player, 3 AS viewable_time, '07' AS publisher_id")
    assert statistics.project_events(raw_df).collect() == [
        (None, None, None, "07", 3.0, None)
    ]


def test_reading_json_events_preserves_leading_zeros(spark, tmp_path):
    lines = [json.dumps({**as_object(row), "player": "x"}) for row in FIRST_BATCH]
    (tmp_path / "events.jsonl").write_text("\n".join(lines))
    assert to_multiset(read_events(spark, str(tmp_path), "json")) == to_multiset(
        FIRST_BATCH
    )
