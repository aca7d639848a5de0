"""Relational building blocks over DataFrames: projections and filters,
joins, aggregates, ranking, set operations, data checks and sessions."""
