"""Text corpus preparation for language-model training: deduplication, filtering, scoring and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read no
other columns, so extra columns may have any name. Null text is treated as an empty string, and empty
input produces empty output.

Row-level operators process every row regardless of its id. Operators that compare documents use
``doc_id`` as the key: they drop rows with a null id and collapse rows that share an id into one
document, keeping the maximum ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value with each task, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
