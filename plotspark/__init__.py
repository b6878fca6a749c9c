"""plotspark: Spark jobs that prepare ecological field-plot data.

The package harmonises environment observations from a forest inventory and
a vegetation survey, projects plot locations onto an equal-area grid,
expands plot footprints into lattice sampling points split by map tile,
summarises a 65-band raster stack over every plot, assigns lichen and
bryophyte taxa to functional groups by ordered rules, and audits which
registered sites are missing from each product.

Layout:

* ``functions``  - ``Column`` expressions (recodes, unit conversions, map
  projection, grid arithmetic).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (plot summaries,
  joins, rasterisation, zonal statistics, the taxon classifier).
* ``sources``    - readers and writers (Parquet tables, CSV, tiled point
  folders, SQLite and JDBC scans, raster catalogues and decoders).
* ``plans``      - end-to-end jobs; each public job takes a Spark session and
  the folder holding the input tables and returns a ``DataFrame``.
* ``streaming``  - incremental versions of the register and survey jobs.
"""

__version__ = "0.1.0"
