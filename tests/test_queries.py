"""Validate every catalog query that has reference SQL against DuckDB."""

import inspect

import pytest

from cliptally.plans.catalog import QUERIES
from tests.support import to_multiset, connect_duckdb

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def get_reference_sql(name):
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder", "empty_folder"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    result_df = QUERIES[name](spark, folder)
    with connect_duckdb(folder) as connection:
        expected = connection.sql(get_reference_sql(name))
        types = [
            DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in result_df.dtypes
        ]
        assert (result_df.columns, types) == (
            expected.columns,
            list(map(str, expected.types)),
        )
        assert to_multiset(result_df, digits=8) == to_multiset(
            expected.fetchall(), digits=8
        )


def test_only_nondeterministic_queries_lack_reference_sql():
    assert {name for name in QUERIES if not get_reference_sql(name)} == {
        "approx_merge_unique_clips",
        "approx_top_publishers",
        "approx_unique_clips_trailing_week",
        "encode_event_batches",
        "generate_events",
        "publish_event_batches",
        "stream_approx_unique_clips",
    }
