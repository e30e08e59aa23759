"""Operators that turn a table of documents into training data for language models.

Each operator takes a DataFrame with a `text` column and, where documented, `doc_id`, `lang` or
`source`. Unless its docstring says otherwise:

- it returns every input row, including duplicates, with its output columns added;
- output columns overwrite input columns of the same name, and all other columns are preserved;
- null text is treated as an empty string, and long text is never truncated;
- `doc_id` is a nullable integer that need not be unique;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
