import pytest

from cliptally.llm.lookup import look_up
from cliptally.schemas import LONG, TEXT, build_schema
from tests.support import to_multiset, make_dataframe

ROW_SCHEMA = build_schema(number=LONG, site=TEXT, label=LONG)
GROUP_SCHEMA = build_schema(site=TEXT, size=LONG, label=TEXT)


@pytest.mark.parametrize("busy_keys", [0, 1, 2, 100])
def test_lookup_result_is_independent_of_broadcast_key_count(spark, busy_keys):
    rows = [
        (1, "a", 0),
        (1, "a", 0),
        (2, "a", 0),
        (3, None, 0),
        (4, None, 0),
        (5, "b", 0),
    ]
    groups = [
        ("a", 3, None),
        (None, 2, "no site"),
        ("b", 1, "small"),
        ("unused", 0, "empty"),
    ]
    rows = make_dataframe(spark, [*rows, (6, "c", 0)], ROW_SCHEMA)
    groups = make_dataframe(spark, groups, GROUP_SCHEMA)
    result = look_up(rows, groups, ["site"], "size", busy_keys)
    assert result.columns == ["number", "site", "label", "size"]
    assert to_multiset(result) == to_multiset(
        [
            *[(number, "a", None, 3) for number in (1, 1, 2)],
            *[(number, None, "no site", 2) for number in (3, 4)],
            (5, "b", "small", 1),
            (6, "c", None, None),
        ]
    )


def test_empty_lookup_table_preserves_all_rows(spark):
    result = look_up(
        make_dataframe(spark, [(1, "a", 0)], ROW_SCHEMA),
        make_dataframe(spark, [], GROUP_SCHEMA),
        ["site"],
        "size",
    )
    assert to_multiset(result) == to_multiset([(1, "a", None, None)])
