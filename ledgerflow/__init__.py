"""ledgerflow: account-activity ELT, a star schema and order-book spread monitoring on Spark.

Layers:

* ``sources``   read landed rows, load rules, order-book polls; write and read warehouse tables.
* ``functions`` column expressions (cell parsing, order-book prices, spreads).
* ``operators`` DataFrame -> DataFrame transforms (cleaning, set operations, keys, analytics).
* ``plans``     jobs that write: metadata-driven cleaning, the star build, spread files.
* ``streaming`` the same work as Structured Streaming queries with checkpoints.
* ``jobs``      one function per named report, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
