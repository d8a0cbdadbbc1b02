"""Operators that prepare text and vectors for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to the tables ``documents``, ``labels``, ``pages``
and ``embeddings`` of one folder.  Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so Python workers do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
