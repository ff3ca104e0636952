"""Prepare a text corpus for training language models: scan, filter, deduplicate, mix and store.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless
documented otherwise:

* Null text is treated as an empty string, and text is never truncated.
* ``doc_id`` is only passed through, so it may be null or non-unique. Duplicate rows are treated as
  separate documents.
* Empty input produces an empty result with the usual schema.
* Extra columns are never read, regardless of their names. Reports omit them, and filters pass them
  through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
