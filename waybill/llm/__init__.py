"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library imports this
package; ``jobs`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package and its submodules by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
