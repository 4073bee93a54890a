"""Ball-by-ball cricket analytics on Spark.

The package turns raw delivery and match feeds into a validated delivery fact,
Gold aggregates, rankings, a chase win-probability model, entity linking over
question logs and vector retrieval, all as DataFrame operators:

- ``sources``: readers and writers for raw tables, stores and exports.
- ``functions``: column expressions shared by the operators (rounding, text
  keys, cricket rules, hashes).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: jobs that read tables from a folder and compose operators; each
  job takes ``(spark, root)``.
- ``streaming``: Structured Streaming versions of the live scorecard and
  chase probability.
"""

__version__ = "0.1.0"
