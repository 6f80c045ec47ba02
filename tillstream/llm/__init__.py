"""Operators that turn raw documents, web pages and conversations into training data.

Conventions shared by the document operators:

- They read `doc_id` and `text`, and treat null text as an empty string.
- Rows with the same `doc_id` are treated as duplicates of one document.
- Operators that rewrite text preserve the other columns, overwriting any with the same name as an
  output column. All other operators return only their output columns.
- Empty input produces an empty result with the usual schema.
- Reused intermediate results are written to `spark.checkpoint.dir`, so calling an operator
  triggers Spark jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
