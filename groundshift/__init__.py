"""groundshift: ground-deformation analytics on Spark.

The package turns a radar scene archive (catalog listings, interferogram tiles,
granule attributes, boundary polygons, published subsidence feeds and metadata
sidecars) into displacement grids, labelled cells, ranked hotspot reports and
scene metadata, as composable ``DataFrame -> DataFrame`` operators.

Layout:

* ``functions``  column expressions (dates, rates, labels, text decoding)
* ``sources``    table readers, raw file readers (catalog pages, CSV feeds, GeoJSON boundaries, sidecar and
                 granule files) and the CSV / JSON sinks
* ``operators``  relational operators over whole tables
* ``plans``      named queries and jobs that read a folder of tables
* ``streaming``  incremental forms of the catalog, feed and grid jobs
"""

__version__ = "0.1.0"
