"""End-to-end jobs.

Each public job takes a Spark session and the folder that holds the input
tables (``<table>.parquet``) and returns a lazy ``DataFrame``; nothing is
collected.  Jobs whose product is a file also have a ``write_*`` companion.
"""
