"""Embed small Python values as literals in a query plan."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def typed_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal of the given type. `lit` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
