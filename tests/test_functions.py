import random
from datetime import date, datetime, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from cliptally.functions import clock
from cliptally.functions.lists import distinct_non_null, pair_key
from cliptally.functions.numbers import finite_sum
from cliptally.schemas import DOUBLE, build_schema
from tests.support import HOUR, INF, NAN, NEW_YEAR, make_dataframe


def make_double_df(spark, values):
    return make_dataframe(spark, [(value,) for value in values], build_schema(x=DOUBLE))


def total(df):
    return df.agg(finite_sum(F.col("x"))).first()[0]


def test_finite_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    values = [rng.randint(-5_000, 30_000) / 1000 for _ in range(5_000)]
    expected = float(sum(Decimal(str(value)) for value in values))
    df = make_double_df(spark, values)
    subtotals = df.groupBy(F.hash("x") % 17).agg(finite_sum(F.col("x")).alias("x"))
    assert [total(df.coalesce(1)), total(df.repartition(7)), total(subtotals)] == [
        expected
    ] * 3


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], 0.0),
        ([None, NAN, INF, -INF], 0.0),
        ([0.1, NAN, 0.2], 0.3),
        ([1e307, 5.0, -1e307], 5.0),
        ([1e-12, 1e-12], 2e-12),
    ],
)
def test_finite_sum_skips_only_null_and_non_finite_values(spark, values, expected):
    assert total(make_double_df(spark, values)) == expected


def test_hour_day_night_and_date_at_boundaries(spark):
    cases = {
        NEW_YEAR + 7 * HOUR - 0.000001: (6, "night", date(2024, 1, 1)),
        NEW_YEAR + 7 * HOUR: (7, "day", date(2024, 1, 1)),
        NEW_YEAR + 19 * HOUR - 0.5: (18, "day", date(2024, 1, 1)),
        NEW_YEAR + 19 * HOUR: (19, "night", date(2024, 1, 1)),
        -0.5: (23, "night", date(1969, 12, 31)),
        -62_135_596_800.0: (0, "night", date.min),
        253_402_300_799.5: (23, "night", date.max),
    }
    cases |= dict.fromkeys([None, NAN, INF, -INF, NEW_YEAR * 1000], (None, None, None))
    x = F.col("x")
    time_columns = clock.hour_of_day(x), clock.day_night(x), clock.utc_date(x)
    assert make_double_df(spark, cases).select(*time_columns).collect() == list(
        cases.values()
    )


@pytest.mark.parametrize("zone", ["Europe/Rome", "Asia/Kathmandu", "America/St_Johns"])
def test_hour_of_day_respects_time_zone_and_daylight_saving(spark, zone):
    start = datetime(2024, 3, 1, tzinfo=timezone.utc).timestamp()
    timestamps = [start + quarter_hour * 900 for quarter_hour in range(4_000)]
    result_df = make_double_df(spark, timestamps).select(
        clock.hour_of_day(F.col("x"), zone)
    )
    assert result_df.collect() == [
        (datetime.fromtimestamp(t, ZoneInfo(zone)).hour,) for t in timestamps
    ]


def test_distinct_non_null_removes_nulls_and_duplicates(spark):
    arrays_df = spark.sql(
        "SELECT explode(array(array('b', NULL, '', 'b'), array(), NULL)) AS items"
    )
    result_df = arrays_df.select(F.sort_array(distinct_non_null(F.col("items"))))
    assert result_df.collect() == [(["", "b"],), ([],), ([],)]


def test_pair_keys_do_not_collide(spark):
    pairs = spark.sql(
        "VALUES ('a', 'bc'), ('ab', 'c'), ('', 'abc'), ('1:a', ''), ('', '1:a')"
    )
    assert pairs.select(pair_key(F.col("col1"), F.col("col2"))).distinct().count() == 5
