"""Prepare text corpora for language-model training: filtering, deduplication, mixing and tokenization.

The operators take a DataFrame of documents with ``doc_id`` (integer) and ``text`` columns. Unless noted otherwise:

- null text is treated as an empty string, and texts are never truncated;
- every row is a document, even if its id is null or duplicated, so a duplicate row is a duplicate document;
- empty input produces an empty result with the usual schema;
- an operator that adds columns overwrites existing columns of the same name and preserves all others.
"""

import sys

from pyspark import cloudpickle

# Tasks run functions from this package; pickle them by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
