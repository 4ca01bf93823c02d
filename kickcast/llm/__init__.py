"""Text preprocessing for language-model training: cleaning, scoring, deduplication and encoding.

Document operators take a DataFrame with ``doc_id`` and ``text`` and return the same rows with
result columns added. Unless documented otherwise, all operators follow these rules:

- Other columns pass through, but a result column overwrites an input column of the same name.
- Null text has no words, lines or tokens, and text transformations preserve nulls.
- Rows with the same id and text count as one document, and each row receives the same result.
  Rows that share only an id are separate documents. Null ids are valid and sort last.
- Text is never truncated, regardless of length. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
