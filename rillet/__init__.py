"""rillet: line-feed analytics on Spark.

Text lines arrive from receivers (prose, integers, ``key,value`` pairs).  This
library turns them into word counts, running totals, count windows, time
windows (tumbling, sliding, session), approximate summaries and deliveries to
sinks.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves batch tables and Structured
Streaming, and Catalyst plans the shuffles.
"""

__version__ = "0.1.0"
