"""Shop-activity analytics on Spark.

Cart events arrive as JSON messages on a topic. This package decodes them,
keeps a checked event log and per-product counts, and joins both with the
product catalog to answer which products are trending, which products each
shopper touched most recently, and what sits in open carts.

Layout:

* ``functions``  column expressions (decoding, canonical emails, prices, dates)
* ``sources``    table, topic and JDBC readers and table writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs over a folder of tables, one per report or task
* ``streaming``  Structured Streaming applications and their sinks
"""

__version__ = "0.1.0"
