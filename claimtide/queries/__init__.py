"""Predefined queries over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

The directory holds the tables of :class:`claimtide.sources.datasets.Dataset` and is never modified. Queries that run
a job use a new lake under ``spark.checkpoint.dir`` and return the output that the job wrote there.
"""
