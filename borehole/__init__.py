"""borehole: drilling-telemetry, portal-usage and rig-file analytics on Spark.

Every operator is a function from DataFrames to DataFrames built from the
DataFrame API, so Catalyst sees one declarative plan per job.  ``borehole.jobs``
binds the operators to a folder of Parquet tables.
"""

__all__ = ["jobs"]
