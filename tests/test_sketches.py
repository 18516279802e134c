"""Compare sketch-based estimates with exact results."""

import math
from collections import defaultdict
from datetime import date

import pytest

from cliptally.jobs import summaries
from cliptally.operators import statistics
from cliptally.plans import estimates, merges, streams, totals
from cliptally.plans.inputs import read_event_log
from tests.support import DAY, NEW_YEAR, to_multiset, make_event, make_dataframe


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, count in exact.items():
        assert abs(estimated[key] - count) <= (max(3, 0.05 * count) if count else 0)


def assert_leaders_within_bounds(leaderboard, exact):
    exact = {publisher: count for publisher, count in exact.items() if count}
    error_bound = math.ceil(sum(exact.values()) / 1000)
    top_ids = {row.publisher_id for row in leaderboard}
    assert len(top_ids) == len(leaderboard) == min(10, len(exact))
    by_estimate = sorted(
        leaderboard, key=lambda row: (-row.estimated_count, row.publisher_id)
    )
    assert [row.leader_rank for row in by_estimate] == list(
        range(1, len(leaderboard) + 1)
    )
    max_omitted_count = max(
        (exact[publisher] for publisher in exact.keys() - top_ids), default=0
    )
    for row in leaderboard:
        assert abs(row.estimated_count - exact[row.publisher_id]) <= error_bound
        assert max_omitted_count <= exact[row.publisher_id] + 2 * error_bound


def test_merged_clip_estimates(spark, folder):
    exact_df = merges.merge_unique_clips(spark, folder).drop("unique_clips")
    estimated_df = estimates.approx_merge_unique_clips(spark, folder)
    assert_close(dict(estimated_df.collect()), dict(exact_df.collect()))


def test_streamed_clip_estimates(spark, folder):
    exact_df = totals.unique_clip_count_by_publisher(spark, folder)
    estimated_df = streams.stream_approx_unique_clips(spark, folder)
    assert_close(dict(estimated_df.collect()), dict(exact_df.collect()))


def test_trailing_week_estimates(spark, folder):
    daily_clips = defaultdict(set)
    for row in statistics.prepare_daily_publisher_events(
        read_event_log(spark, folder)
    ).collect():
        daily_clips[row.publisher_id, row.event_date.toordinal()].add(row.clip)
    exact = {
        (publisher, day): len(
            {
                clip
                for offset in range(7)
                for clip in daily_clips.get((publisher, day - offset), ())
            }
            - {None}
        )
        for publisher, day in daily_clips
    }
    estimated = estimates.approx_unique_clips_trailing_week(spark, folder).collect()
    assert_close(
        {(publisher, day.toordinal()): count for publisher, day, count in estimated},
        exact,
    )


def test_top_publisher_estimates(spark, folder):
    exact = dict(totals.event_count_by_publisher(spark, folder).collect())
    assert_leaders_within_bounds(
        estimates.approx_top_publishers(spark, folder).collect(), exact
    )


def test_high_cardinality_sketches_stay_compact_and_merge_without_double_counting(
    spark, tmp_path
):
    store = summaries.ClipSummaries(spark, str(tmp_path))
    for batch_index, start_id in enumerate([0, 200_000, 0]):
        clips_df = spark.range(start_id, start_id + 400_000)
        store.add(
            clips_df.selectExpr("'07' AS publisher_id", "string(id) AS clip"),
            f"batch-{batch_index}",
        )
    assert_close(dict(store.estimates().collect()), {"07": 600_000})
    assert len(store.read(summaries.CLIP_SKETCHES).first().sketch) < 33 * 1024


def test_late_events_merge_into_sketch_for_their_event_date(spark, tmp_path):
    store = summaries.DailyClipSummaries(spark, str(tmp_path))
    store.add(
        make_dataframe(
            spark, [make_event("a"), make_event("b", at=NEW_YEAR + 6 * DAY)]
        ),
        "first",
    )
    store.add(
        make_dataframe(
            spark,
            [make_event("a"), make_event(""), make_event(None, at=NEW_YEAR + 7 * DAY)],
        ),
        "late",
    )
    assert to_multiset(store.estimates()) == to_multiset(
        [
            ("01", date(2024, 1, 1), 2),
            ("01", date(2024, 1, 7), 3),
            ("01", date(2024, 1, 8), 1),
        ]
    )


@pytest.mark.parametrize(
    "publisher",
    ["string(id)", "string(id % 30000)", "string(if(id % 3 = 0, -1 - id % 4, id))"],
    ids=["all different", "evenly spread", "four heavy hitters"],
)
def test_top_publishers_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, publisher
):
    select_exprs = f"{publisher} AS publisher_id", "'e' AS event_id"
    events_df = spark.range(300_000).selectExpr("id", *select_exprs)
    store = summaries.PublisherFrequencies(spark, str(tmp_path))
    store.add(events_df.filter("id < 100000"), "first")
    store.add(events_df.filter("id >= 100000"), "second")
    exact = dict(statistics.event_count_by_publisher(events_df).collect())
    assert_leaders_within_bounds(store.estimates().collect(), exact)
    assert len(store.read(summaries.FREQUENCIES).first().sketch.sketch) < 300 * 1024


def test_sketch_supports_top_n_up_to_configured_limit(spark, tmp_path):
    events_df = spark.range(100_000).selectExpr(
        "string(id) AS publisher_id", "'e' AS event_id"
    )
    store = summaries.PublisherFrequencies(spark, str(tmp_path))
    store.add(events_df, "first", most_leaders=50)
    assert store.estimates(50).count() == 50
    with pytest.raises(ValueError, match="at most 50"):
        store.estimates(51)
