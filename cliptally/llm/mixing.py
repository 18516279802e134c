"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

The mix is a sequence of blocks. Each is assigned to the source with the highest quotient
`target / (2 * blocks assigned + 1)`, and every `blocks_per_shard` consecutive blocks form a shard.
Each shard therefore has integer quotas proportional to the targets, and rounding errors do not
accumulate. A source's last block is truncated to the words needed to reach its target.

Blocks are selected after the quotas are fixed. A source's documents are concatenated in a seeded
order, repeated cyclically and split into blocks. The source fills its quotas with consecutive
blocks from a seeded offset. As a result, no word is repeated until all have been used, and a
document is split only at a shard boundary or at the start or end of its source's allocation.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.llm.frames import document_key, documents_by_key
from cliptally.operators.running import compute_running_totals
from cliptally.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_SOURCES = 100_000
MAX_BLOCK_WORDS = 256
BLOCKS_OF_SMALLEST_SOURCE = 200
MAX_SMALL_BLOCKS = 2**20


class Recipe(NamedTuple):
    """Configuration for a data mix.

    `weights` maps sources to weights, and unlisted sources get weight 0. If it is a sequence, it is
    cycled over the sources in code point order, nulls last. The total budget, `total_share` times
    the input word count, is allocated by weight. No source is used more than `max_repeats` times,
    and any shortfall is redistributed among the others.

    Each source meets its target to the nearest word. `block_words` sets the granularity at which
    sources are distributed across shards. By default, blocks are sized to give the smallest target
    `BLOCKS_OF_SMALLEST_SOURCE` blocks, as far as a total of `MAX_SMALL_BLOCKS` allows, and never
    exceed `MAX_BLOCK_WORDS`.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: int = 1
    block_words: int | None = None
    blocks_per_shard: int = 4096
    seed: int = 0


class MixPlan(NamedTuple):
    """A planned mix. `row_no` uniquely identifies an input row, even among duplicates.

    `documents`: (row_no, key, source, size, source_size, target) for every input row.
    `quotas`: (shard, source, quota), the number of blocks each source contributes to each shard.
    `spans`: (shard, row_no, key, lap, first_word, words), the word range that a shard selects from
    a document in one pass (`lap`) over its source.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame
    block_words: int


def plan_mix(docs: DataFrame, config: Recipe) -> MixPlan:
    """Plan which word spans to select from documents with `doc_id`, `text` and `source`.

    A document's size is its word count, split on ASCII whitespace. Null text has size 0 and is
    never selected. A null source is treated like any other. Duplicate rows and rows with null ids
    each count as a document, and quotient ties go to the earlier source. The result is
    deterministic for the same rows and seed, regardless of partitioning. Empty input gives an
    empty mix.

    One total per source is collected to the driver, up to `MAX_SOURCES`. Offsets within a source
    come from range-partitioned running totals, so a source of any size is spread across all tasks.
    """
    _validate_config(config)
    sizes_df = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        _mix_document_key(),
        F.col("source").cast("string"),
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size"),
    )
    sizes_df = materialize(sizes_df, "sizes")
    source_table, block_words = _build_source_table(sizes_df, config)
    sources_df = F.broadcast(docs.sparkSession.createDataFrame(source_table))
    documents_df = sizes_df.join(sources_df, F.col("source").eqNullSafe(F.col("name")))

    targets = source_table["target"].to_numpy()
    supplies = source_table["supply"].to_numpy()
    blocks = int(supplies.sum())
    shards_df = docs.sparkSession.range(math.ceil(blocks / config.blocks_per_shard))
    quotas_df = shards_df.mapInArrow(
        partial(
            _compute_shard_quotas, targets, supplies, blocks, config.blocks_per_shard
        ),
        "shard long, source_no long, first_block long, quota long",
    )
    last_block = F.col("first_block") + F.col("quota") - 1
    selected_blocks_df = quotas_df.select(
        "shard",
        "source_no",
        F.explode(F.sequence("first_block", last_block)).alias("block"),
    )
    spans_df = (
        _split_into_blocks(documents_df, block_words, config)
        .join(selected_blocks_df.hint("merge"), ["source_no", "block"])
        .groupBy("shard", "row_no", "key", "lap")
        .agg(F.min("first_word").alias("first_word"), F.sum("words").alias("words"))
    )
    return MixPlan(
        documents_df.select("row_no", "key", "source", "size", "source_size", "target"),
        quotas_df.join(sources_df, "source_no").select(
            "shard", F.col("name").alias("source"), "quota"
        ),
        spans_df,
        block_words,
    )


def count_selected_words(plan: MixPlan) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, source) for each input row.

    `taken` is the number of words selected, including repeats.
    """
    word_counts_df = plan.spans.groupBy("row_no").agg(F.sum("words").alias("taken"))
    return plan.documents.join(word_counts_df, "row_no", "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of `docs` selected by the plan, once per selection.

    If a source's allocation starts or ends inside a document, `text` is trimmed to the selected
    words. This affects at most two rows per source. All other columns are unchanged.
    """
    selections_df = plan.spans.groupBy("row_no", "key", "lap").agg(
        F.min("first_word").alias("first_word"), F.sum("words").alias("words")
    )
    selections_df = selections_df.join(
        plan.documents.select("row_no", "size"), "row_no"
    )
    words_with_whitespace = F.regexp_extract_all(
        "document.text", F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
    )
    selected_words = F.slice(
        words_with_whitespace,
        F.col("first_word").cast("int") + 1,
        F.col("words").cast("int"),
    )
    trimmed_text = F.when(
        F.col("words") < F.col("size"), F.array_join(selected_words, "")
    )
    document = F.col("document").withField(
        "text", trimmed_text.otherwise(F.col("document.text"))
    )
    selected_docs_df = documents_by_key(docs, _mix_document_key()).join(
        selections_df, "key"
    )
    return selected_docs_df.select(document.alias("document")).select("document.*")


def capped_shares(total: float, weights: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess over a cap among the other entries."""
    is_fixed = weights == 0
    shares = np.zeros(len(weights))
    while not is_fixed.all():
        shares[~is_fixed] = (
            (total - shares[is_fixed].sum())
            * weights[~is_fixed]
            / weights[~is_fixed].sum()
        )
        if not (exceeds_cap := shares > caps).any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        is_fixed |= exceeds_cap
    return shares


def allocate_sainte_lague(
    votes: np.ndarray, caps: np.ndarray, seats: int
) -> np.ndarray:
    """Return seats per party, awarding `seats` to the top quotients `votes / 1, votes / 3, ...`.

    No party exceeds its cap, and ties go to the earlier party. Uses binary search for the cutoff
    quotient instead of assigning seats one at a time, so it stays fast for any number of seats.
    """
    caps = np.where(votes > 0, caps, 0)
    if seats >= caps.sum():
        return caps

    def count_seats(inverse_cutoff: float) -> np.ndarray:
        return np.minimum(np.floor((votes * inverse_cutoff + 1) / 2), caps).astype(
            np.int64
        )

    low = 0.0
    high = float(((2 * caps + 1)[votes > 0] / votes[votes > 0]).max())
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if count_seats(mid).sum() <= seats else (low, mid)
    allocated = count_seats(low)
    tied = count_seats(high) - allocated
    return allocated + np.diff(
        np.minimum(np.cumsum(tied), seats - allocated.sum()), prepend=0
    )


def _mix_document_key() -> Column:
    return document_key("text", "source")


def _validate_config(config: Recipe) -> None:
    weights = (
        config.weights.values()
        if isinstance(config.weights, Mapping)
        else config.weights
    )
    if not weights or not all(
        0 <= value < math.inf for value in (*weights, config.total_share)
    ):
        raise ValueError(
            "a mix needs weights and a total share that are finite and not negative"
        )
    counts = config.max_repeats, config.blocks_per_shard, config.block_words
    if any(count is not None and count < 1 for count in counts):
        raise ValueError("repeats, block size and blocks per shard must be at least 1")


def _build_source_table(sizes_df: DataFrame, config: Recipe) -> tuple[pa.Table, int]:
    """Return a table of per-source targets and block counts (`supply`), and the block size."""
    totals = dict(
        sizes_df.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix has at most {MAX_SOURCES} sources; group them more coarsely"
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    sizes = np.array([totals[name] for name in names], np.int64)
    if isinstance(config.weights, Mapping):
        weights = [config.weights.get(name, 0) for name in names]
    else:
        weights = list(islice(cycle(config.weights), len(names)))

    caps = config.max_repeats * sizes
    targets = capped_shares(
        config.total_share * sizes.sum(), np.array(weights, float), caps
    )
    ideal_block_words = (
        targets[targets > 0].min(initial=math.inf) / BLOCKS_OF_SMALLEST_SOURCE
    )
    min_block_words = max(math.ceil(targets.sum() / MAX_SMALL_BLOCKS), 1)
    block_words = config.block_words or int(
        min(max(ideal_block_words, min_block_words), MAX_BLOCK_WORDS)
    )
    target_words = np.rint(targets).astype(np.int64)
    columns = {
        "name": pa.array(names, pa.string()),
        "source_no": np.arange(len(names)),
        "source_size": sizes,
        "words_before": np.cumsum(sizes) - sizes,
        "target": targets,
        "target_words": target_words,
        "supply": (target_words + block_words - 1) // block_words,
    }
    return pa.table(columns), block_words


def _compute_shard_quotas(
    targets: np.ndarray,
    supplies: np.ndarray,
    blocks: int,
    blocks_per_shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            starts = allocate_sainte_lague(targets, supplies, shard * blocks_per_shard)
            ends = allocate_sainte_lague(
                targets, supplies, min((shard + 1) * blocks_per_shard, blocks)
            )
            active_sources = np.flatnonzero(ends > starts)
            columns = {
                "shard": np.full(len(active_sources), shard),
                "source_no": active_sources,
                "first_block": starts[active_sources],
                "quota": (ends - starts)[active_sources],
            }
            yield pa.record_batch(columns)


def _split_into_blocks(
    documents_df: DataFrame, block_words: int, config: Recipe
) -> DataFrame:
    """Return each document's word span in every block it overlaps in its source's allocation."""
    sort_keys = [
        F.col("source_no"),
        F.xxhash64(F.lit(config.seed), "key"),
        F.col("row_no"),
    ]
    size = F.col("size")
    block = F.col("block")
    start = F.col("start")
    non_empty_df = documents_df.filter(size > 0).drop("source", "target")
    cumulative_df = compute_running_totals(
        non_empty_df, sort_keys, words_so_far=size
    ).rows

    blocks_per_pass = F.ceil(F.col("source_size") / block_words)
    skipped_words = (
        F.pmod(F.xxhash64(F.lit(config.seed), "name"), blocks_per_pass) * block_words
    )
    offset_in_source = F.col("words_so_far") - size - F.col("words_before")
    span_start = F.greatest(start, F.lit(0))
    span_end = F.least(start + size, F.col("target_words"))
    overlapping_blocks = F.sequence(
        F.floor(span_start / block_words), F.floor((span_end - 1) / block_words)
    )
    overlap_start = F.greatest(start, block * block_words)
    return (
        cumulative_df.withColumn(
            "lap", F.explode(F.sequence(F.lit(0), F.lit(config.max_repeats)))
        )
        .withColumn(
            "start",
            offset_in_source + F.col("lap") * F.col("source_size") - skipped_words,
        )
        .withColumn(
            "block", F.explode(F.when(span_start < span_end, overlapping_blocks))
        )
        .select(
            "source_no",
            "block",
            "row_no",
            "key",
            "lap",
            (overlap_start - start).alias("first_word"),
            (F.least(span_end, (block + 1) * block_words) - overlap_start).alias(
                "words"
            ),
        )
    )
