"""Structured Streaming jobs over arriving feed rows and landed lines.

Every job keeps its progress in a checkpoint folder and writes idempotently
per micro-batch, so a stopped job resumes where it left off without dropping
or repeating rows.  The ``(spark, tables_dir)`` entry points read the feed
table as a stream with the ``availableNow`` trigger: everything present is
processed in micro-batches and the query stops.
"""
