"""Check physical plans for performance regressions that would go unnoticed on small inputs."""

import re

import pytest

from cliptally.plans.catalog import QUERIES
from tests.support import explain_plan


@pytest.fixture
def plan(spark, awkward_folder):
    return lambda name: explain_plan(QUERIES[name](spark, awkward_folder), "formatted")


def count_plan_operators(plan_text, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("viewable_time_by_publisher", "publisher_id:string,viewable_time:double"),
        ("top_publishers", "event_id:string,publisher_id:string"),
        ("unique_clip_count_by_publisher", "clip:string,publisher_id:string"),
        ("views_by_country_day_night", "country:string,timestamp:double"),
    ],
)
def test_statistics_prune_unused_columns(plan, name, columns):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan(name)) == [columns]


def test_invalid_timestamp_filter_is_pushed_down(plan):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", plan("views_by_country_day_night")
    )
    assert (
        "IsNotNull(country)" in pushed_filters
        and "LessThan(timestamp" in pushed_filters
    )


def test_archive_read_schema_is_pruned_to_clip_lists(plan):
    read_schemas = "".join(re.findall(r"ReadSchema: .*", plan("union_clip_sets")))
    assert (
        "unique_clips_count_per_publisher" in read_schemas
        and "viewable_time" not in read_schemas
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_event_batches", 0),
        ("label_day_night", 0),
        ("validate_snapshots", 0),
        ("encode_event_batches", 1),
        ("merge_publisher_counts", 1),
        ("merge_viewable_time", 1),
        ("top_publishers", 1),
        ("merge_unique_clips", 2),
        ("statistics_by_all_groupings", 2),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert count_plan_operators(plan(name), "Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["decode_event_batches", "event_lateness", "repeated_messages"]
)
def test_messages_are_parsed_in_single_plan_node(plan, name):
    assert sum("from_json" in node for node in plan(name).split("\n\n")) == 1


def test_write_keyed_events_parses_values_once(plan):
    assert plan("write_keyed_events").count("from_json") == 1


def test_top_publishers_per_batch_applies_limit_before_and_after_shuffle(plan):
    assert (
        count_plan_operators(plan("top_publishers_per_batch"), "WindowGroupLimit") == 2
    )


def test_leaderboard_movement_avoids_global_sort(plan):
    plan_text = plan("leaderboard_movement")
    assert (
        "view_events" in plan_text
        and "rangepartitioning" not in plan_text
        and count_plan_operators(plan_text, "Window") == 0
    )
