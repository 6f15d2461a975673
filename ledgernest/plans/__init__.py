"""Plans: the jobs of the library, each a composition of sources, operators and sinks.

Functions named after a job take ``(spark, tables_dir)`` and read the feed
tables ``<tables_dir>/<feed>.parquet``; functions that build DataFrames from
DataFrames are the reusable core.
"""
