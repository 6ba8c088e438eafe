"""Operators that turn a raw text corpus into training data for a language model.

A *documents* table has ``doc_id`` (long), ``text`` (string) and optionally other columns. IDs may
be null or duplicated, and null text is treated as empty. Operators that add columns overwrite
existing columns of the same name and leave the rest unchanged.

Several operators scan their input more than once, so pass a materialized table or a cheap,
deterministic view of one. Intermediate results are written to ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
