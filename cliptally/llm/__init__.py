"""Text corpus preparation for model training: scoring, filtering, mixing and packaging.

Nothing outside this package depends on it. The operators expect documents with an integer `doc_id`
and a `text` column; `queries` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
