"""Corpus preprocessing for language model training: filtering, deduplication, redaction, tokenization and batching.

Operators expect ``doc_id`` and ``text`` columns, and some also use ``lang``. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
