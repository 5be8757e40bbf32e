"""Operators that prepare a text corpus for training language models.

Every operator takes documents as a DataFrame with an integer ``doc_id`` and a ``text`` column, and follows three rules:

* Null text is treated as an empty string, and long text is never truncated.
* Empty input produces empty output.
* Other columns may have any name. An output column replaces a passthrough column of the same name.

Each operator documents how it handles null ids, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
