"""Build nested statistics documents for consumers that need a single object instead of tables.

A small document is a single row. A large one is split into pieces with the same schema, each with
at most `piece_size` totals, clips and counts, so no task has to hold the whole document. Pieces
are numbered from 0 and ordered by country, then by (publisher, clip). The top publishers are in
piece 0, which always exists.

A publisher's clips may span any number of pieces. It then has an entry in each, containing that
piece's clips and their count; `flatten_list_document` and `flatten_lookup_document` merge these
partial entries.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from cliptally.functions.lists import join_with_commas
from cliptally.functions.literals import typed_literal
from cliptally.functions.numbers import finite_or_null
from cliptally.operators import ranking, statistics
from cliptally.operators.archive import document_entries
from cliptally.operators.merge import (
    GROUP_KEYS,
    Parts,
    StoredTotals,
    is_publisher_total,
    union_by_name,
)
from cliptally.operators.running import compute_running_totals
from cliptally.schemas import (
    DOUBLE,
    LONG,
    PUBLISHER_COUNT_SCHEMA,
    SNAPSHOT_DOCUMENT_SCHEMA,
    TEXT,
    build_schema,
)

PIECE_SIZE = 100_000

# The three `*_before` columns hold the offset of this piece's first entry in each list, so every
# piece can be read independently.
LIST_PIECE_SCHEMA = build_schema(
    build_schema(
        piece_no=LONG,
        publishers_before=LONG,
        clip_sets_before=LONG,
        countries_before=LONG,
    ),
    SNAPSHOT_DOCUMENT_SCHEMA,
)

# To look up a publisher, read the pieces whose id range contains it.
LOOKUP_PIECE_SCHEMA = build_schema(
    piece_no=LONG,
    first_publisher=TEXT,
    last_publisher=TEXT,
    statistics=build_schema(
        viewable_time_sum_per_publisher=MapType(TEXT, DOUBLE),
        top_n_publisher_by_count=build_schema(
            data=ArrayType(PUBLISHER_COUNT_SCHEMA), publishers=TEXT
        ),
        unique_clips_count_per_publisher=build_schema(
            data=MapType(TEXT, TEXT), counts=MapType(TEXT, LONG)
        ),
        clips_count_per_country_day_night=MapType(
            TEXT, build_schema(day=LONG, night=LONG)
        ),
    ),
    last_update_timestamp=DOUBLE,
)


def build_list_document(
    aggregated: DataFrame, updated_at: float, piece_size: int = PIECE_SIZE
) -> DataFrame:
    """Convert rows in `merge.aggregate_events` format to key-sorted lists in `LIST_PIECE_SCHEMA`."""
    has_time = F.col("viewable_time").isNotNull()
    has_clips = F.col("publisher_id").isNotNull()
    is_country = F.col("country").isNotNull()
    total_cols = {"viewable_time": F.when(is_publisher_total(), F.col("viewable_time"))}
    with_piece_no = _assign_pieces(
        aggregated.filter(has_clips | is_country).withColumns(total_cols),
        piece_size,
        publisher_no=is_publisher_total().cast("long"),
        country_no=is_country.cast("long"),
    )
    entries = _group_entries_by_piece(
        with_piece_no, "viewable_time", "count", "publisher_no", "country_no"
    )

    time_list = _collect_sorted_list(has_time, "publisher_id", "viewable_time")
    clip_list = _collect_sorted_list(
        has_clips, "publisher_id", "unique_clips", "unique_clips_count"
    )
    country_list = _collect_sorted_list(is_country, "country", "daynight", "count")
    statistics_struct = F.struct(
        time_list.alias("viewable_time_sum_per_publisher"),
        _build_top_publishers_section(with_piece_no.filter(is_publisher_total())),
        clip_list.alias("unique_clips_count_per_publisher"),
        country_list.alias("clips_count_per_country_day_night"),
    )
    return entries.agg(
        F.min(F.when(has_time, F.col("publisher_no") - 1)).alias("publishers_before"),
        F.min(F.when(has_clips, F.col("publisher_no") - 1)).alias("clip_sets_before"),
        F.min(F.when(is_country, F.col("country_no") - 1)).alias("countries_before"),
        statistics_struct.alias("statistics"),
        F.lit(float(updated_at)).alias("last_update_timestamp"),
    )


def flatten_list_document(pieces: DataFrame) -> DataFrame:
    """Flatten document pieces into entries, each with its position in the full list."""
    offset_cols = {
        "time": "publishers_before",
        "clips": "clip_sets_before",
        "country": "countries_before",
    }
    statistic = F.col("statistic")
    offset = F.coalesce(
        *(F.when(statistic == name, F.col(c)) for name, c in offset_cols.items())
    )
    position = (F.zeroifnull(offset) + F.col("position")).cast("int").alias("position")
    value_cols = [
        "id",
        "daynight",
        "viewable_time",
        "count",
        "members",
        "last_update_timestamp",
    ]
    entries = document_entries(
        pieces, ["piece_no", *offset_cols.values(), "last_update_timestamp"]
    )
    entries = entries.select("piece_no", "statistic", position, *value_cols)
    non_clip_entries = entries.filter(statistic != "clips").drop("piece_no")
    return non_clip_entries.unionByName(
        _merge_clip_set_parts(entries.filter(statistic == "clips"))
    )


def build_lookup_document(
    totals: StoredTotals | Parts, updated_at: float, piece_size: int = PIECE_SIZE
) -> DataFrame:
    """Convert totals to maps keyed by publisher or country, as `LOOKUP_PIECE_SCHEMA` rows."""
    if isinstance(totals, StoredTotals):
        times, counts, clip_lists, countries = totals
        clips = statistics.explode_clip_lists(clip_lists).distinct()
    else:
        times = totals.publishers
        counts = totals.publishers
        countries = totals.countries
        clips = union_by_name(
            totals.pairs, times.filter("unique_clips_count = 0").select("publisher_id")
        )
    combined = union_by_name(
        times.select(
            "publisher_id",
            F.zeroifnull(finite_or_null(F.col("viewable_time"))).alias("total"),
        ),
        clips.withColumn("has_set", F.lit(True)),
        statistics.pivot_day_night(countries).withColumn("daynight", F.lit("both")),
    )
    entries = _group_entries_by_piece(
        _assign_pieces(combined, piece_size), "total", "has_set", "day", "night"
    )

    def collect_map(key: str, value: Column, required_col: str) -> Column:
        return F.map_from_entries(
            _collect_sorted_list(F.col(required_col).isNotNull(), key, value)
        )

    clip_section = F.struct(
        collect_map(
            "publisher_id", join_with_commas(F.col("unique_clips")), "has_set"
        ).alias("data"),
        collect_map("publisher_id", F.col("unique_clips_count"), "has_set").alias(
            "counts"
        ),
    )
    statistics_struct = F.struct(
        collect_map("publisher_id", F.col("total"), "total").alias(
            "viewable_time_sum_per_publisher"
        ),
        _build_top_publishers_section(counts),
        clip_section.alias("unique_clips_count_per_publisher"),
        collect_map("country", F.struct("day", "night"), "day").alias(
            "clips_count_per_country_day_night"
        ),
    )
    return entries.agg(
        F.min("publisher_id").alias("first_publisher"),
        F.max("publisher_id").alias("last_publisher"),
        statistics_struct.alias("statistics"),
        F.lit(float(updated_at)).alias("last_update_timestamp"),
    )


def flatten_lookup_document(pieces: DataFrame) -> DataFrame:
    """Return (lookup, key, total, count, members) for each map entry and leaderboard entry."""
    sections = pieces.select("piece_no", "statistics.*")

    def explode_map(
        lookup: str, map_col: Column | str, output_col: str, value_col: str = "value"
    ) -> DataFrame:
        exploded = sections.select(F.explode(map_col))
        return exploded.select(
            F.lit(lookup).alias("lookup"), "key", F.col(value_col).alias(output_col)
        )

    clips = F.col("unique_clips_count_per_publisher")
    clip_set_parts = F.arrays_zip(
        F.map_keys(clips["data"]).alias("key"),
        F.map_values(clips["data"]).alias("members"),
        F.map_values(clips["counts"]).alias("count"),
    )
    clip_sets = _merge_clip_set_parts(
        sections.select("piece_no", F.inline(clip_set_parts))
    )
    top_publishers_map = F.create_map(
        F.lit("all"), "top_n_publisher_by_count.publishers"
    )
    return union_by_name(
        explode_map("viewable_time", "viewable_time_sum_per_publisher", "total"),
        clip_sets.select(F.lit("clip_count").alias("lookup"), "key", "count"),
        clip_sets.select(F.lit("clips").alias("lookup"), "key", "members"),
        explode_map("day", "clips_count_per_country_day_night", "count", "value.day"),
        explode_map(
            "night", "clips_count_per_country_day_night", "count", "value.night"
        ),
        explode_map(
            "leader", F.map_from_entries("top_n_publisher_by_count.data"), "count"
        ),
        explode_map(
            "publishers", F.when(F.col("piece_no") == 0, top_publishers_map), "members"
        ),
    )


def _assign_pieces(df: DataFrame, piece_size: int, **increments: Column) -> DataFrame:
    """Add `piece_no` and a running sum of each of `increments` to rows keyed by `GROUP_KEYS`."""
    sort_order = [
        F.asc(name)
        for name in (*GROUP_KEYS, *(c for c in df.columns if c not in GROUP_KEYS))
    ]
    numbered = compute_running_totals(
        df, sort_order, row_no=F.lit(1), **increments
    ).rows
    return numbered.withColumn("piece_no", F.floor((F.col("row_no") - 1) / piece_size))


def _group_entries_by_piece(df: DataFrame, *value_cols: str) -> GroupedData:
    """Aggregate to one row per piece and publisher (with clips) or country label; group by piece."""
    # Add a placeholder row so that piece 0 exists even when the input is empty.
    partitioned = union_by_name(
        df, df.sparkSession.sql("SELECT 0L AS piece_no")
    ).repartition("piece_no")
    entries = partitioned.groupBy(
        "piece_no", "publisher_id", "country", "daynight"
    ).agg(
        statistics.collect_sorted_clips(),
        F.count("clip").alias("unique_clips_count"),
        *(F.max(name).alias(name) for name in value_cols),
    )
    return entries.groupBy("piece_no")


def _merge_clip_set_parts(parts: DataFrame) -> DataFrame:
    """Merge the (piece_no, count, members) parts of each clip set, grouping by all other columns."""
    sorted_members = _collect_sorted_list(F.col("count") > 0, "piece_no", "members")[
        "members"
    ]
    group_cols = [
        name for name in parts.columns if name not in ("piece_no", "count", "members")
    ]
    return parts.groupBy(group_cols).agg(
        F.sum("count").alias("count"), join_with_commas(sorted_members).alias("members")
    )


def _build_top_publishers_section(counts: DataFrame) -> Column:
    top_publishers = [
        dict(zip(PUBLISHER_COUNT_SCHEMA.names, entry))
        for entry in ranking.collect_leaderboard(counts).items()
    ]
    top_publishers_literal = typed_literal(
        top_publishers, ArrayType(PUBLISHER_COUNT_SCHEMA)
    )
    data = F.when(F.col("piece_no") == 0, top_publishers_literal).otherwise(F.array())
    section = F.struct(
        data.alias("data"), join_with_commas(data["publisher_id"]).alias("publishers")
    )
    return section.alias("top_n_publisher_by_count")


def _collect_sorted_list(condition: Column, *fields: Column | str) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))
