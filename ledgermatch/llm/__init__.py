"""LLM training data preparation: archiving, filtering, deduplication, tokenization and scoring.

Operators take a DataFrame of documents with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Texts are processed in full, regardless of length.
- Rows are keyed by id and text together. Rows with duplicate or null ids each get their
  own result, and rows with the same id and text get the same result.
- Deduplication keeps the row with the smallest id. Null ids sort last, and
  a hash of the text breaks ties.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
