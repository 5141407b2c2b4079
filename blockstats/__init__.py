"""blockstats: land-use and parking analytics on Spark.

The package turns a city's development monitor, land-use census tables,
boundary layers and kerbside sensor events into block-by-year panels,
parking-per-dwelling metrics, hour-of-week usage types and smoothed trends.
Every function builds a lazy Spark plan; nothing is collected to the driver
except bounded model state (medoids, spline coefficients, category names).

Layout:

- ``functions``: column expressions (slugs, keys, recodes, ratios, labels).
- ``operators``: reusable DataFrame operators (strict sums, pivots, row
  numbers, hour-of-week matrices, k-medoids, cyclic splines, LOESS,
  reprojection).
- ``sources``: readers and writers (declared tables, CSV, typed stores,
  layers, snapshots, archives, shapefiles).
- ``plans``: the study's data products, as functions of DataFrames and as
  ``*_from_tables(spark, tables_dir)`` jobs over a folder of Parquet tables.
- ``streaming``: Structured Streaming versions of the feed-driven products.
"""

__version__ = "0.1.0"
