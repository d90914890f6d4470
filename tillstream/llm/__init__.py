"""Operators that turn a web crawl into a training corpus: archives, extraction, filters, deduplication and mixing.

Operators expect fixed column names (``doc_id``, ``text``, ``page_id`` and so on) and return one row per input row
unless documented otherwise. Other columns pass through, but are overwritten by output columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
