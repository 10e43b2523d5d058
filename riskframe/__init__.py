"""riskframe: Spark-native feature, scoring and evaluation jobs for rare-event (fraud) tables.

Subpackages:

* ``sources``   - reading event tables, side tables, model tables and JSON request bodies.
* ``functions`` - column expressions (null flags, time parts, keys, row statistics).
* ``operators`` - DataFrame operators: exact ordered ranks, time splits, fitted encoders,
  profiles, ranking metrics, bootstrap, tree scoring and attribution.
* ``plans``     - named jobs over the payment tables, each ``job(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming scoring of request bodies.
"""

__version__ = "0.1.0"
