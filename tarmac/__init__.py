"""tarmac: batch and streaming analytics on flight records and plain text, built on Spark.

Every operator is a ``DataFrame -> DataFrame`` function made of Spark's own
expressions, so the same code runs on a laptop or a cluster.  The modules are:

* ``tarmac.functions``  column expressions with exact parsing and formatting rules
* ``tarmac.sources``    line tables, flight and carrier parsing, text files, sinks
* ``tarmac.operators``  projections, joins, aggregations, sketches, graph search, models
* ``tarmac.plans``      whole jobs over a folder of line tables, with their writers
* ``tarmac.streaming``  the same jobs over files as they land, restartable
"""

__version__ = "0.1.0"
