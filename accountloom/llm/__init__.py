"""Text preprocessing for language-model training: scoring, deduplication, filtering and encoding.

Each module contains one DataFrame-to-DataFrame operator or a shared helper. ``jobs`` runs the
operators on a directory of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
