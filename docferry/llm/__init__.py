"""Prepare a text corpus for language-model training: filter, deduplicate, mix, pack and score.

Each operator is a DataFrame function in its own module, and ``queries`` applies them to a directory
of tables. Throughout this package, a *word* is a sequence of characters other than ASCII whitespace,
and null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
