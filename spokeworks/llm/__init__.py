"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise,
operators preserve every input row, including duplicates and null ids, and append their results as new columns.
Other columns pass through, unless a result column of the same name replaces them. Null text is treated as empty,
and empty input produces empty output. Each text is loaded in full, so task memory usage scales with the
longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
