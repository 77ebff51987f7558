"""Prepare language model training data from a document corpus.

Operators take a DataFrame with ``doc_id`` and ``text`` and always process the full text. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Each input row produces one output row, so duplicate rows and null ids pass through unchanged.
- An empty DataFrame produces an empty DataFrame with the usual schema.
- Other columns are ignored, regardless of name. Filters return them unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
