"""Text preprocessing for language-model training: extraction, filtering, deduplication, scrubbing and packing.

Operators read documents from the ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and every document is processed in full.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. Operators that add columns overwrite existing columns of the same name; filters
  return their input rows unmodified.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
