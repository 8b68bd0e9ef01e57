"""meridian: flight, place, social-graph and subscriber analytics as PySpark DataFrame jobs.

Layout:

* ``sources``   -- declared schemas, readers for delimited text and Parquet, ingest jobs
                   that quarantine bad rows and write partitioned tables.
* ``functions`` -- column expressions shared by the operators (great-circle distance,
                   word splitting, date building, value cleaning).
* ``operators`` -- DataFrame-to-DataFrame operators, one per analytic question.
* ``plans``     -- jobs that read a folder of tables, run an operator and return its result.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.

The caller owns the SparkSession; nothing here changes session settings, except that a
checkpoint folder is chosen when the session has none.
"""

__version__ = "0.1.0"
