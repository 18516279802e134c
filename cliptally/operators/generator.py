"""Generate uniformly random events for load tests and demos.

Every value is a hash of the seed and the event number, so the output is deterministic across runs
and partitionings, and a retried task produces exactly the same rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.schemas import COUNTRIES, MAX_VIEWABLE_TENTHS

START_OF_2024 = 1_704_067_200
EVENTS_PER_SECOND = 1_000

_EVENTS_PER_TASK = 4_000_000
_MAX_ID_WIDTH = 15


def generate_events(
    spark: SparkSession,
    num_events: int,
    seed: int = 0,
    clip_width: int = 4,
    publisher_width: int = 2,
    start_time: float = START_OF_2024,
) -> DataFrame:
    """Generate events numbered by `event_no`, 1,000 per second from `start_time` (epoch seconds).

    Clip and publisher ids are zero-padded numbers of the given widths.
    """
    if num_events < 0:
        raise ValueError(f"the number of events cannot be negative: {num_events}")
    if not (1 <= clip_width <= _MAX_ID_WIDTH and 1 <= publisher_width <= _MAX_ID_WIDTH):
        raise ValueError(f"id widths run from 1 to {_MAX_ID_WIDTH} digits")
    event_no = F.col("id")

    def seeded_hash(salt: str) -> Column:
        return F.xxhash64(F.lit(f"{seed}:{salt}"), event_no)

    def padded_id(salt: str, width: int) -> Column:
        return F.lpad(F.pmod(seeded_hash(salt), 10**width).cast("string"), width, "0")

    country = F.get(
        F.lit(list(COUNTRIES)),
        F.pmod(seeded_hash("country"), len(COUNTRIES)).cast("int"),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_events // _EVENTS_PER_TASK
    )
    return spark.range(0, num_events, 1, num_partitions).select(
        event_no.alias("event_no"),
        padded_id("clip", clip_width).alias("clip"),
        country.alias("country"),
        _uuid_version_4(seeded_hash("identity"), seeded_hash("filler")).alias(
            "event_id"
        ),
        padded_id("publisher", publisher_width).alias("publisher_id"),
        (F.pmod(seeded_hash("time"), MAX_VIEWABLE_TENTHS + 1) / 10).alias(
            "viewable_time"
        ),
        (start_time + event_no / EVENTS_PER_SECOND).alias("timestamp"),
    )


def _uuid_version_4(unique_bits: Column, filler_bits: Column) -> Column:
    """Build a UUID that contains all 64 bits of `unique_bits`.

    xxHash64 maps distinct 64-bit numbers to distinct hashes, so event ids are unique.
    """
    unique_hex, filler_hex = (
        F.lower(F.lpad(F.hex(bits), 16, "0")) for bits in (unique_bits, filler_bits)
    )
    variant = F.substring(F.lit("89ab"), F.pmod(filler_bits, 4).cast("int") + 1, 1)
    return F.concat_ws(
        "-",
        unique_hex.substr(1, 8),
        unique_hex.substr(9, 4),
        F.concat(F.lit("4"), filler_hex.substr(1, 3)),
        F.concat(variant, filler_hex.substr(4, 3)),
        F.concat(unique_hex.substr(13, 4), filler_hex.substr(7, 8)),
    )
