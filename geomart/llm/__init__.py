"""Operators that turn raw text and web pages into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in geomart imports this package. Executor-side
code is pickled by value, so executors need its third-party dependencies but do not need geomart installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
