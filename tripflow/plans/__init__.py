"""Whole jobs: each composes readers, operators and writers into one
plan. Jobs that take ``(spark, root)`` read the raw tables of ``root`` and
return their result as a DataFrame."""
