"""layercake: a PySpark engine for layered (bronze, silver, gold) vehicle data pipelines.

Raw extract files land daily. Bronze keeps each vehicle id as first delivered, silver holds the
distinct typed rows, and gold holds the make/year aggregates that reports read. Every step is a
Spark DataFrame plan; writes go through a small commit log so that replaced and published tables
are seen whole or not at all.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
