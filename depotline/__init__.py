"""depotline: replication, denormalisation and dashboard jobs for factory operations data on Spark.

The package is a set of DataFrame -> DataFrame transformations (``operators``), readers and
writers (``sources``), column helpers (``functions``), finished jobs that combine them
(``plans``) and continuous jobs (``streaming``).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
