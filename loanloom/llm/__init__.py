"""Prepare a text corpus for language model training: extraction, filtering, deduplication and mixing.

The operators take a DataFrame and the names of its input columns. Most return the same rows with additional
columns. An output column overwrites any input column of the same name; all other columns pass through.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
