"""Spark-native anomaly, risk and shortfall analytics for retail shelf, order and stock tables.

The package is organised by kind of object:

* ``sources``   -- table readers with declared schemas, and atomic table sinks.
* ``functions`` -- functions that return a ``Column`` (keys, bins, flags, scoring rules).
* ``operators`` -- functions from ``DataFrame`` to ``DataFrame`` (peers, profiles, caps,
  scalers, sampling, metrics).
* ``models``    -- fitted models: per-group NumPy kernels run through ``applyInPandas``,
  ``pyspark.ml`` wrappers, data-parallel autoencoders, clustering.
* ``plans``     -- end-to-end jobs that read the retail tables and return a result.
* ``streaming`` -- Structured Streaming jobs over the same tables.
"""

__version__ = "0.1.0"
