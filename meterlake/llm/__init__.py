"""Operators that prepare text for training language models.

Documents are a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Output columns overwrite input columns of the same name; no other column names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
