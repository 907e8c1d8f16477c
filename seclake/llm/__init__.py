"""Operators that turn a corpus of documents into training data: filtering,
scoring, deduplication, mixing, formatting and tokenisation.

Every operator takes a DataFrame and reads only the columns it names; other
columns, whatever they are called, do not disturb it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
