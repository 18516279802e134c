"""Scratch space on the cluster's shared storage, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cliptally.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """A location that nothing has used yet, under the folder named by `spark.checkpoint.dir`.

    All locations of one application share a parent, so they can be expired together once the
    application has ended. Results are read from them lazily, so they must stay until then.
    """
    app_id = spark.conf.get("spark.app.id")
    return f"{_get_scratch_root(spark)}/cliptally/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to a scratch table and read it back to freeze its rows and truncate lineage."""
    return write_table(df, scratch_location(df.sparkSession, prefix), partition_by)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").startswith("local")


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions, based on the shuffle partition count.

    The number cannot change once the state has been created.
    """
    config_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(config_key, None) is None and is_local_mode(spark):
        # Each batch writes to every partition, and the default of 200 is too many for one machine.
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(config_key))


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="cliptally-")
