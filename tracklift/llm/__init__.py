"""Corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Nothing else in the library imports this package. Unless documented otherwise, each operator

- returns one row per input row, so duplicate rows get the same result and empty input produces empty output;
- preserves the input columns, except that an output column overwrites one with the same name;
- processes texts of any length without truncation, and treats null text as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
