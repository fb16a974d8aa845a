"""Operators that turn raw pages, documents and conversations into language-model training data.

Documents are rows with `doc_id` (bigint) and `text`. Unless documented otherwise, an operator
returns every input row with its output columns added. An input column with the same name as an
output column is overwritten; all other columns pass through, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
