"""Operators for preparing training text: search, near-duplicates, toxicity,
line dedup, HTML extraction, tokenising, mixing, WARC archives and quality.

The functions that run inside tasks travel with the job: this package is
pickled by value, so executors need only its third-party packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
