"""reelhouse: Spark jobs over a film-and-awards database and raw user records.

The library answers the same questions over three shapes of one movie database
(relational tables, a document export and an XML export), runs analyses of raw
user record lines, and performs validated, key-checked inserts and conditional
updates on Parquet tables.  Every job is a Spark DataFrame plan: the work is
partitioned and shuffled by Spark, and nothing is gathered on the driver.

Layout:

* ``sources``   -- readers and parsers (Parquet tables, JSON documents, XML
  fragments, user record lines, tab-separated text).
* ``functions`` -- column expressions shared by several jobs.
* ``operators`` -- multi-step DataFrame operators (null-aware anti join,
  id-list join, arg-min/arg-max, graph traversal, keyed-table writes,
  caller-supplied map/reduce hooks).
* ``plans``     -- the queries themselves, each a function of DataFrames plus a
  ``*_job(spark, folder)`` runner that reads the tables from a folder.
* ``streaming`` -- Structured Streaming versions of the counting and insert jobs.
"""

__version__ = "0.1.0"
