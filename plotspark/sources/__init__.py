"""Readers and writers: Parquet tables, CSV, tiled point folders, SQLite,
JDBC and raster catalogues."""
