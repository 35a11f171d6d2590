"""tallyline: Spark jobs for a shop's sales, clickstream, members, text and streams.

Functions from this package that run inside tasks (pandas functions, UDFs)
are shipped by value, so executors need only PySpark and its Python
dependencies, not an installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
