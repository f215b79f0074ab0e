"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with `doc_id` and `text` columns. Every row is a document, even if its id is
null or duplicated. Operators that add columns preserve existing ones, overwriting any with the same
name. Words are delimited by ASCII whitespace. Token ids are serialized as binary values of
little-endian unsigned 32-bit integers.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
