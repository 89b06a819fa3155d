"""verst: text search, survey cleaning, statistics, matrix, signal, image and
puzzle-checking operators written as plain Spark DataFrame transformations.

Layout:

* ``verst.functions`` -- ``Column -> Column`` helpers (stripping, tokenising,
  pixel luma, missing-value markers).
* ``verst.operators`` -- ``DataFrame -> DataFrame`` operators that compose with
  ``df.transform``.
* ``verst.sources`` -- readers and writers for the tables the jobs consume and
  produce.
* ``verst.plans`` -- complete jobs: each takes ``(spark, root)`` where ``root``
  is the folder holding the input tables, and returns the result DataFrame.
* ``verst.streaming`` -- Structured Streaming variants of the jobs that keep a
  stored table current as input arrives.
"""

__version__ = "0.4.0"


def _ship_functions_by_value() -> None:
    """Functions of this package that run inside Spark tasks (pandas
    functions of grouped and mapped operators) are serialised with their
    code, so executors run them without the package being installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
