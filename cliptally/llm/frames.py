"""DataFrame helpers for passing input columns through an operator, regardless of their names."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def working_name(stem: str) -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"{stem}_{uuid.uuid4().int}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_name = working_name("record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def document_key(*columns: str) -> Column:
    """Build a join key from `doc_id` and a hash of `columns`, to handle null or duplicate ids."""
    # `try_add` makes the hash nullable, matching its schema when read back from a table. If the key
    # types differed, a join would cast one side and shuffle the documents a second time.
    content_hash = F.try_add(F.xxhash64(*columns, *map(F.isnull, columns)), F.lit(0))
    return F.struct("doc_id", content_hash.alias("content")).alias("key")


def documents_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return (key, document) with one full row per key, deduplicating before the shuffle."""
    return docs.select(key, F.struct("*").alias("document")).dropDuplicates(["key"])
