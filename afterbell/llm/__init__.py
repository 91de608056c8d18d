"""Text preprocessing for LLMs: extraction, filtering, deduplication, tokenisation and sharding.

Operators take a DataFrame with a ``text`` column and add their results as new columns, returning
one row per input row. Existing columns with the same name as an output are overwritten, and all
others pass through. Document search and hard negative mining return their matches instead. Nothing
else in afterbell depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
