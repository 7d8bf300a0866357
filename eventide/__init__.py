"""Event analytics on Spark: rides, fares, card payments, clicks and text feeds.

Every public operator is a plain function from DataFrame(s) to a DataFrame. The
same function serves a batch table or, where the plan allows it, a streaming
DataFrame. The ``plans`` package wires operators to the feed tables and the
``streaming`` package runs the long-lived jobs with watermarks and state.
"""

import sys as _sys

try:
    # Python functions that run inside Spark tasks (pandas UDFs, stateful
    # processors) are shipped by value, so executors need no installed copy.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
