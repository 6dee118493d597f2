"""Community moves on a graph packed into NumPy blocks, with Spark shuffling only the deltas between blocks.

Results match the join-based implementations in `louvain` and `moves`, which handle graphs not worth packing.
"""

import sys

from pyspark import cloudpickle

# Tasks run functions from this package. Pickle them by value so that executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
