"""Clickstream and ad-click analytics for online shops, on PySpark.

* ``functions``  column expressions that define the log formats
* ``sources``    explicit schemas, and readers for directories, databases and message topics
* ``operators``  general-purpose DataFrame operators that handle key skew
* ``plans``      batch analyses, written as DataFrame transformations
* ``jobs``       idempotent batch jobs that persist their results
* ``streaming``  Structured Streaming jobs with exactly-once outputs
* ``mining``     graph and pattern mining
* ``models``     machine learning models
* ``sinks``      result tables, per-batch tables and key-value stores
"""

__version__ = "0.1.0"
