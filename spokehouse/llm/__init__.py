"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise:

* Null text is treated as empty. Texts are never truncated.
* Null or duplicate ``doc_id`` values are passed through like any other.
* Other columns are never read, so their names can't collide with an operator's internal columns.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
