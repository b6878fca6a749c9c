"""Incremental jobs: files that arrive in a folder are read with ``readStream``.

Arriving rows are only ever added, as plain Parquet; what is current is worked
out when a table is read.  Spark's checkpoint, kept beside the data, records how
far a stream has come, so a job stopped at any moment goes on where it was.
"""
