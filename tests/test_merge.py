import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cliptally import schemas
from cliptally.jobs.snapshot import CLIPS, SnapshotStore
from cliptally.operators import merge, statistics
from tests import awkward_tables as awkward
from tests.support import (
    FIRST_BATCH,
    SECOND_BATCH,
    to_multiset,
    make_event,
    make_dataframe,
    explain_plan,
)

EVENT_STRATEGY = st.tuples(
    st.sampled_from(awkward.CLIPS),
    st.sampled_from(awkward.COUNTRIES),
    st.sampled_from([None, "e"]),
    st.sampled_from(awkward.PUBLISHERS[:5]),
    st.sampled_from(awkward.TIMES[:10]),
    st.sampled_from(awkward.TIMESTAMPS),
)


@pytest.mark.parametrize(
    ("statistic", "merge_into"),
    [
        (statistics.viewable_time_by_publisher, merge.merge_viewable_time),
        (statistics.event_count_by_publisher, merge.merge_publisher_counts),
        (statistics.unique_clips_by_publisher, merge.merge_unique_clips),
        (statistics.views_by_country_day_night, merge.merge_country_day_night),
    ],
)
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(batches=st.lists(st.lists(EVENT_STRATEGY, max_size=30), min_size=2, max_size=3))
def test_incremental_merge_matches_full_aggregation(
    spark, statistic, merge_into, batches
):
    state = statistic(make_dataframe(spark, []))
    for batch in reversed(batches):
        state = merge_into(state, make_dataframe(spark, batch))
    assert to_multiset(state) == to_multiset(
        statistic(make_dataframe(spark, [row for rows in batches for row in rows]))
    )


def test_merge_recomputes_stored_clip_counts(spark):
    stale_rows = [("01", ["b", None, "a", "b"], 99), ("02", [], 5)]
    stored_df = make_dataframe(spark, stale_rows, schemas.PUBLISHER_CLIPS_SCHEMA)
    merged_df = merge.merge_unique_clips(
        stored_df, make_dataframe(spark, [make_event(clip="a"), make_event(clip="")])
    )
    assert to_multiset(statistics.format_clip_sets(merged_df)) == to_multiset(
        [("01", ",a,b", 3), ("02", "", 0)]
    )


@pytest.mark.parametrize("buckets", [3, 20])
def test_finds_new_pairs_without_shuffling_stored_pairs(spark, tmp_path, buckets):
    store = SnapshotStore(spark, str(tmp_path / "it's a 100% odd name"))
    store.commit("empty", lambda draft: None, buckets=buckets)
    for batch_id, batch in enumerate([FIRST_BATCH, SECOND_BATCH]):
        store.add_events(make_dataframe(spark, batch), str(batch_id))
    new_pairs = [("01", "0003"), ("04", "0001"), ("01", "")]
    incoming_df = make_dataframe(
        spark,
        [*new_pairs, ("01", "0001"), ("03", "0005"), ("02", "0003")],
        schemas.CLIP_PAIR_SCHEMA,
    )
    with store.draft().read_bucketed(CLIPS) as stored_df:
        result_df = merge.find_new_clip_pairs(incoming_df, stored_df)
        plan = explain_plan(result_df)
        assert to_multiset(result_df) == to_multiset(new_pairs)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert spark.catalog.listTables() == []
