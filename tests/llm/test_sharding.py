from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cliptally.llm import sharding
from tests.llm.corpus import (
    long_text,
    edge_case_texts,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import to_multiset

LIMIT = 3_000
ROWS = [(doc_id, generate_text(doc_id, doc_id * 37 % 300)) for doc_id in range(200)]


def reference_extendible_hashing(entries, limit):
    """Run textbook extendible hashing on (hash bits, size) and return each hash's final prefix."""
    buckets = {"": []}
    for entry in entries:
        (prefix,) = (prefix for prefix in buckets if entry[0].startswith(prefix))
        buckets[prefix].append(entry)
        pending = [prefix]
        while pending:
            prefix = pending.pop()
            if (
                sum(size for _, size in buckets[prefix]) > limit
                and len(buckets[prefix]) > 1
            ):
                members = buckets.pop(prefix)
                for child in (prefix + "0", prefix + "1"):
                    buckets[child] = [
                        member for member in members if member[0].startswith(child)
                    ]
                    pending.append(child)
    return {bits: prefix for prefix, members in buckets.items() for bits, _ in members}


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("limit", [LIMIT, 20_000, 10**9])
def test_shards_match_reference_extendible_hashing(spark, limit):
    bits = F.lpad(F.bin(F.xxhash64(F.lit(0), "doc_id", "text")), 64, "0")
    rows = (
        sharding.assign_shards(texts(spark, ROWS), limit)
        .withColumn("bits", bits)
        .collect()
    )
    expected = reference_extendible_hashing(
        [(row.bits, len(row.text.encode()) + 8) for row in rows], limit
    )
    assert {row.bits: row.hash_prefix for row in rows} == expected
    assert {row.hash_prefix: row.shard for row in rows} == {
        prefix: shard_id
        for shard_id, prefix in enumerate(sorted(set(expected.values())))
    }


def test_adding_documents_splits_only_overflowing_buckets(spark):
    before_df, after_df = (
        sharding.assign_shards(texts(spark, r), LIMIT) for r in (ROWS[:190], ROWS)
    )
    old, new = (
        dict(df.select("doc_id", "hash_prefix").collect())
        for df in (before_df, after_df)
    )
    assert all(new[doc_id].startswith(prefix) for doc_id, prefix in old.items())
    assert (
        0
        < len({prefix for doc_id, prefix in old.items() if new[doc_id] != prefix})
        <= 10
    )


def test_duplicates_use_overflow_shards_and_only_single_document_shards_exceed_limit(
    spark,
):
    duplicates = [(7, generate_text(7, 50))] * 100 + [(None, None)] * 800
    rows = [*ROWS, *edge_case_texts(), *duplicates, *[(5000, long_text())] * 2]
    docs = with_conflicting_columns(
        texts(spark, rows), "shard", "prefix", "depth", "n_bytes"
    )
    sharded_rows = sharding.assign_shards(docs, LIMIT).collect()
    assert to_multiset(row[:2] for row in sharded_rows) == to_multiset(rows)
    assert {row.prefix for row in sharded_rows} == {"theirs"}
    shards = group_by_shard(sharded_rows)
    assert sorted(shards) == list(range(len(shards)))
    for members in shards.values():
        assert sum(row.n_bytes for row in members) <= LIMIT or len(members) == 1
        assert len({row.hash_prefix for row in members}) == 1


def test_writes_one_file_per_shard_with_all_columns(spark, tmp_path):
    docs = with_conflicting_columns(texts(spark, ROWS + edge_case_texts()))
    written_rows = sharding.write_shards(
        docs, str(tmp_path / "shards"), 20_000
    ).collect()
    assert to_multiset(row[: len(docs.columns)] for row in written_rows) == to_multiset(
        docs
    )
    file_counts = Counter(
        path.parent.name for path in (tmp_path / "shards").rglob("*.parquet")
    )
    assert file_counts == {
        f"shard={shard}": 1 for shard in group_by_shard(written_rows)
    }


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        sharding.write_shards(texts(spark, []), str(tmp_path / "shards")).collect()
        == []
    )


def test_raises_when_bucket_count_exceeds_maximum(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_BUCKETS", 10)
    with pytest.raises(ValueError, match="larger shards"):
        sharding.assign_shards(texts(spark, ROWS), LIMIT)
