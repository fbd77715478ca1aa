"""Text corpus preprocessing for language model training.

Operators take document DataFrames with an integer ``doc_id`` and a ``text`` column. Operators that return
documents pass through all other columns, except that their output columns overwrite any of the same name.
:mod:`storekeep.llm.jobs` applies each operator to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
