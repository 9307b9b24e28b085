"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. See this package's ``README.md`` for an
overview. Each module describes its algorithm, and each operator documents its edge cases.

Operators read only the columns that they name, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
