"""Operators that turn a web-scale text corpus into training data for language models.

Each takes a DataFrame of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``,
``html``), selects only the columns it needs and returns a separate result, so extra input columns
cannot conflict. Operators that compare documents also return ``text_hash``, which forms a
composite key with ``doc_id`` to distinguish rows with null or duplicate ids. Use
``tables.left_join_results`` to join these results back to the input.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
