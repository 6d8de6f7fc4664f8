"""eventlens: event-stream analytics as composable Spark DataFrame jobs.

Operators take and return DataFrames and compose with ``df.transform``. Column names, durations and keys are
arguments; every operator runs on Spark SQL (batch) and, where a stream form exists, on Structured Streaming.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value, so Python workers run them without having the
    package installed (pandas functions, partition writers and clients defined here)."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
