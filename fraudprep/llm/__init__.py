"""Text preprocessing for LLM training: filtering, deduplication, privacy and tokenization.

Nothing else in the library imports this package, so it can be left out of a deployment.

Unless documented otherwise, an operator reads the ``text`` column, treats null as an empty string,
processes whole texts, and returns every input row once, including duplicates. Output columns
overwrite input columns of the same name, and all other columns pass through regardless of content.
Filters return the input columns unchanged. Empty input gives an empty result with the same columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
