"""Operators that turn a web crawl into training data for language models.

Every operator processes texts and tables in full. Output columns overwrite input columns of the
same name, and unrelated input columns do not affect its behaviour.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
