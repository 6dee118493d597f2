"""Logistic regression on weighted sparse examples, for any number of features.

`pyspark.ml` has no plain gradient descent and always rescales features, `pyspark.mllib` doesn't support sample
weights, and both require all coefficients to fit on one machine.
"""

import sys

from pyspark import cloudpickle

# Tasks run a few functions from this package. Pickle them by value so that executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
