"""lakekit: data-lake ETL, analytics and feature preparation on Spark.

The package is organised by what a piece of code is:

* ``sources``   -- readers for Parquet tables, CSV, JSON lines, JSON arrays,
                   LIBSVM text, file listings and JDBC tables.
* ``sinks``     -- writers: CSV exports, partitioned Parquet, catalog
                   registration, snapshots, keyed batch loads.
* ``functions`` -- ``Column`` expressions (tokens, entities, type-tagged JSON
                   numbers, key-hash draws, number formatting).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (latest record
                   per key, change merging, flattening, one-hot encoding,
                   histograms, confusion matrices, graph export, ...).
* ``plans``     -- the named jobs, one function ``(spark, data_dir)`` each,
                   grouped by domain, with DuckDB SQL stating their results
                   where SQL can.
* ``streaming`` -- Structured Streaming jobs (change upserts, keyword feed,
                   threshold alarm, file ingest, throttled delivery).
"""

__version__ = "0.1.0"
