"""tripflow: Spark-native batch and streaming jobs over taxi trip records.

The package is a set of plain functions from DataFrames to DataFrames
(``operators``, ``functions``), readers and writers at the edges
(``sources``, ``sinks``), whole jobs that compose them (``plans``) and
Structured Streaming jobs over trip message topics (``streaming``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
