"""Backfill a snapshot from archived messages, committing one version per day."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cliptally.functions import clock
from cliptally.functions.literals import typed_literal
from cliptally.functions.numbers import count_sum
from cliptally.jobs import snapshot
from cliptally.jobs.snapshot import CLIPS, COUNTRIES, PUBLISHERS, REJECTS, SnapshotStore
from cliptally.operators import merge, ranking, statistics
from cliptally.operators.messages import is_reject
from cliptally.schemas import DATE, DOUBLE, LONG, TEXT, build_schema
from cliptally.sources.scratch import materialize
from cliptally.sources.tables import run_concurrently
from cliptally.sources.versioned import Draft, StagedSlices, Version

_DATE_COLUMN = "received_date"
_REPORT_SCHEMA = build_schema(
    received_date=DATE,
    publisher_count=LONG,
    viewable_time=DOUBLE,
    count=LONG,
    clip_pairs=LONG,
    publishers=TEXT,
    day=LONG,
    night=LONG,
)


def replay_message_log(
    messages: DataFrame, location: str, zone: str = "UTC"
) -> DataFrame:
    """Apply messages by UTC arrival date, oldest first, and return the state after each date.

    Dates that are already committed are skipped, so an interrupted replay can resume. Dates must
    therefore be complete and supplied in order: a date that has gained messages since its replay,
    or an uncommitted date older than the latest one replayed, raises `ValueError`.

    A single pass aggregates all pending dates into daily increments: each date's totals and the
    clip pairs first seen on that date. Each version is then the previous version plus that date's
    slice, which requires no additional Spark job.
    """
    store = SnapshotStore(messages.sparkSession, location)
    dated_messages = messages.withColumn(
        _DATE_COLUMN, clock.utc_date_of_instant(F.col("received_at")).cast("string")
    )
    max_ids = dict(
        sorted(dated_messages.groupBy(_DATE_COLUMN).agg(F.max("message_id")).collect())
    )
    versions = {date: store.version_of(_step_id_for_date(date)) for date in max_ids}
    latest_date = store.latest().settings.get("replayed_through", "")
    for date, version in versions.items():
        if version is None and date < latest_date:
            raise ValueError(
                f"{date} cannot be replayed after {latest_date}; apply it as a batch"
            )
        if version is not None and version.notes["last_message_id"] < max_ids[date]:
            raise ValueError(f"{date} was replayed before all its messages had arrived")

    if pending := {
        date: max_ids[date] for date, version in versions.items() if version is None
    }:
        versions |= _commit_dates(
            store,
            dated_messages.filter(F.col(_DATE_COLUMN).isin(*pending)),
            pending,
            zone,
        )
    reports = [
        {_DATE_COLUMN: date, **v.notes, **v.notes["totals"]}
        for date, v in versions.items()
    ]
    return store.spark.tvf.inline(typed_literal(reports, ArrayType(_REPORT_SCHEMA)))


def _step_id_for_date(date: str) -> str:
    return f"messages-of-{date}"


def _commit_dates(
    store: SnapshotStore, messages: DataFrame, max_ids: dict[str, int], zone: str
) -> dict[str, Version]:
    first_draft = store.draft(zone=zone)
    aggregated = materialize(
        snapshot.aggregate_messages(messages, zone, (_DATE_COLUMN,)), "replay"
    )
    publishers, countries, *_ = slices = _write_slices(
        first_draft, aggregated, len(max_ids)
    )
    daily_states = _iter_daily_states(
        list(max_ids),
        merge.union_by_name(store.publishers(first_draft.previous), publishers.rows),
        merge.union_by_name(store.countries(first_draft.previous), countries.rows),
    )
    versions = {}
    for date, leaderboard, totals in daily_states:
        populate_draft = partial(
            _apply_date_slices,
            slices,
            date,
            leaderboard,
            totals=totals,
            last_message_id=max_ids[date],
        )
        versions[date] = store.commit(
            _step_id_for_date(date),
            populate_draft,
            zone=zone,
            buckets=first_draft.buckets(),
        )
    return versions


def _write_slices(
    first_draft: Draft, aggregated: DataFrame, num_dates: int
) -> list[StagedSlices]:
    """Stage the daily increments for the publishers, countries, clips and rejects tables."""
    stage = partial(first_draft.write_ahead, column=_DATE_COLUMN, steps=num_dates)
    increments = merge.Parts.of_reduced(aggregated, [_DATE_COLUMN])
    first_seen = increments.pairs.groupBy(CLIPS.schema.names).agg(
        F.min(_DATE_COLUMN).alias(_DATE_COLUMN)
    )

    def write_clips_then_publishers() -> tuple[StagedSlices, StagedSlices]:
        with first_draft.read_bucketed(CLIPS) as existing_pairs:
            clips = stage(CLIPS, merge.find_new_clip_pairs(first_seen, existing_pairs))
        dfs = increments.publishers, merge.build_clip_increments(clips.rows)
        return clips, stage(
            PUBLISHERS, merge.merge_publisher_totals(*dfs, within=[_DATE_COLUMN])
        )

    (clips, publishers), countries, rejects = run_concurrently(
        aggregated.sparkSession,
        write_clips_then_publishers,
        partial(stage, COUNTRIES, increments.countries),
        partial(stage, REJECTS, aggregated.filter(is_reject())),
    )
    return [publishers, countries, clips, rejects]


def _apply_date_slices(
    slices: Sequence[StagedSlices],
    date: str,
    board: ranking.Leaderboard,
    draft: Draft,
    **notes: object,
) -> None:
    for table_slices in slices:
        draft.add_slice(table_slices, date)
    snapshot.note_leaders(draft, board)
    draft.notes.update(notes)
    draft.settings["replayed_through"] = date


def _iter_daily_states(
    dates: Sequence[str], publishers: DataFrame, countries: DataFrame
) -> Iterator[tuple[str, ranking.Leaderboard, dict]]:
    """Yield (date, leaderboard, running totals) from daily increments; null dates are the baseline.

    Collects one row of totals and the top ten running counts per date to the driver.
    """
    window = Window.partitionBy("publisher_id").orderBy(F.asc_nulls_first(_DATE_COLUMN))
    running_counts = publishers.select(
        _DATE_COLUMN, "publisher_id", F.sum("count").over(window).alias("count")
    )
    top_publishers = ranking.top_publishers_per_group(running_counts, [_DATE_COLUMN])

    is_new = F.col("is_new")
    combined = merge.union_by_name(
        publishers.withColumn("is_new", F.row_number().over(window) == 1), countries
    )
    increments = combined.groupBy(_DATE_COLUMN).agg(
        F.count_if(is_new).alias("publisher_count"),
        statistics.total_viewable_time(),
        count_sum(F.when(is_new.isNotNull(), F.col("count"))).alias("count"),
        count_sum(F.col("unique_clips_count")).alias("clip_pairs"),
        *statistics.day_and_night_counts(),
    )
    top_rows, increment_rows = run_concurrently(
        increments.sparkSession, top_publishers.collect, increments.collect
    )
    increments_by_date = {row[_DATE_COLUMN]: row for row in increment_rows}
    candidates = defaultdict(dict)
    for row in top_rows:
        candidates[row[_DATE_COLUMN]][row["publisher_id"]] = row["count"]

    leaderboard, sums = {}, dict.fromkeys(increments.columns[1:], Decimal(0))
    for date in [None, *dates]:
        leaderboard = ranking.update_leaderboard(leaderboard, candidates[date])
        if date in increments_by_date:
            sums = {
                name: total + Decimal(str(increments_by_date[date][name]))
                for name, total in sums.items()
            }
        if date is not None:
            totals = {
                n: float(v) if n == "viewable_time" else int(v) for n, v in sums.items()
            }
            yield date, leaderboard, totals
