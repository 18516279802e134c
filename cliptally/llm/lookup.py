"""Join rows to a per-group lookup table when the join key may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.llm.frames import working_name

MAX_HOT_KEYS = 10_000


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    size: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join `df` to `lookup_df` on the columns `on`, using null-safe equality.

    `lookup_df` must have one row per join key, and `size` names its column holding the number of
    rows in `df` with that key. Its non-key columns replace any in `df` with the same names and are
    null for unmatched rows. It is read twice, so it should be materialized.

    The `max_hot_keys` most frequent keys are resolved with a broadcast join. Their rows are then
    salted to spread them across the tasks of the shuffle join that resolves the remaining keys, so
    no key in that join holds more than `1 / max_hot_keys` of the rows. The result is not
    partitioned by the join key, which also avoids skew in downstream stages.
    """
    key_col, broadcast_col, shuffled_col = map(
        working_name, ("key", "broadcast", "shuffled")
    )
    value_cols = [name for name in lookup_df.columns if name not in on]
    value = F.struct(*value_cols)
    unsalted_key = F.struct(*on, F.lit(-1).alias(key_col)).alias(key_col)

    hot_keys_df = lookup_df.orderBy(F.desc(size), *on).limit(max_hot_keys)
    hot_keys_df = F.broadcast(
        hot_keys_df.select(unsalted_key, value.alias(broadcast_col))
    )
    df = df.withColumn(key_col, unsalted_key).join(hot_keys_df, key_col, "left")

    salt = F.when(F.isnull(broadcast_col), -1).otherwise(F.spark_partition_id())
    df = df.withColumn(key_col, F.struct(*on, salt.alias(key_col)))
    df = df.join(
        lookup_df.select(unsalted_key, value.alias(shuffled_col)), key_col, "left"
    )
    matched = F.coalesce(broadcast_col, shuffled_col)
    return df.withColumns({name: matched[name] for name in value_cols}).drop(
        key_col, broadcast_col, shuffled_col
    )
