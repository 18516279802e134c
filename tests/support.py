"""Helpers for building small test inputs and comparing results."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cliptally import schemas
from cliptally.sources.tables import TABLE_SCHEMAS, table_location

NAN, INF = math.nan, math.inf
NEW_YEAR = 1_704_067_200.0
HOUR, DAY = 3_600, 86_400

# Publisher 02 ranks first overall but not in either batch alone. The views fall on both sides of
# the 07:00 and 19:00 day/night boundaries, and clips repeat within and across batches.
FIRST_BATCH = [
    ("0001", "IT", "e01", "01", 10.0, NEW_YEAR + 7 * HOUR - 1),
    ("0001", "IT", "e02", "01", 5.5, NEW_YEAR + 7 * HOUR),
    ("0002", "FR", "e03", "01", 0.0, NEW_YEAR + 19 * HOUR - 0.5),
    ("0001", "FR", "e04", "02", 29.9, NEW_YEAR + 19 * HOUR),
    ("0003", "IT", "e05", "02", 0.1, NEW_YEAR + 12 * HOUR),
]
SECOND_BATCH = [
    ("0004", "US", "e06", "03", 1.5, NEW_YEAR + DAY),
    ("0004", "US", "e07", "03", 2.5, NEW_YEAR + 2 * DAY - 1),
    ("0005", "IT", "e08", "03", 3.0, NEW_YEAR + DAY + 12 * HOUR),
    ("0003", "FR", "e09", "02", 0.2, NEW_YEAR + DAY + 8 * HOUR),
    ("0006", "IT", "e10", "02", 4.0, NEW_YEAR + DAY + 20 * HOUR),
]
SNAPSHOT_AFTER_FIRST = [
    ("publisher", "01", "all", 15.5, 3, 2, 1),
    ("publisher", "02", "all", 30.0, 2, 2, 2),
    ("country", "FR", "day", None, 1, None, None),
    ("country", "FR", "night", None, 1, None, None),
    ("country", "IT", "day", None, 2, None, None),
    ("country", "IT", "night", None, 1, None, None),
]
SNAPSHOT_AFTER_BOTH = [
    ("publisher", "01", "all", 15.5, 3, 2, 2),
    ("publisher", "02", "all", 34.2, 4, 3, 1),
    ("publisher", "03", "all", 7.0, 3, 2, 3),
    ("country", "FR", "day", None, 2, None, None),
    ("country", "FR", "night", None, 1, None, None),
    ("country", "IT", "day", None, 3, None, None),
    ("country", "IT", "night", None, 2, None, None),
    ("country", "US", "night", None, 2, None, None),
]


def local_session(overrides: dict) -> SparkSession:
    """Return a session with logging off, tuned for many tiny jobs dominated by compile time."""
    defaults = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.sql.artifact.isolation.enabled": False,
        "spark.sql.codegen.cache.maxEntries": 5_000,
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        "spark.log.level": "OFF",
    }
    return (
        SparkSession.builder.master("local[*]")
        .config(map=defaults | overrides)
        .getOrCreate()
    )


def make_event(
    clip="0001", country="IT", event_id="e", publisher_id="01", time=1.0, at=NEW_YEAR
):
    return clip, country, event_id, publisher_id, time, at


def as_object(row):
    return dict(zip(schemas.EVENT_FIELDS, row))


def make_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(spark, rows, schema=schemas.EVENT_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_rows(path: Path, rows, schema=schemas.EVENT_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def to_multiset(rows, digits=None) -> Counter:
    """Return rows as a multiset where NaN equals NaN; floats are exact unless `digits` is given."""

    def normalize(value):
        if isinstance(value, list):
            return tuple(value)
        if not isinstance(value, float):
            return value
        if math.isnan(value):
            return "NaN"
        return (
            value if digits is None else float(f"{round(value, digits):.{digits + 3}g}")
        )

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in collected_rows)


def nullify_non_finite(rows):
    """Replace NaN and infinity with None to match a JSON round trip, as JSON supports neither."""
    return [
        tuple(None if isinstance(v, float) and not math.isfinite(v) else v for v in row)
        for row in rows
    ]


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view for each standard table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_location(data_dir, name)).create_view(name)
    return connection


def read_file_contents(directory) -> dict[str, bytes]:
    return {
        str(path): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()
