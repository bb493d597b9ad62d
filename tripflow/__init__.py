"""tripflow: borough trip-flow analytics on Spark.

Taxi trip events (one row per departure or arrival end of a trip) are
cleansed, enriched with a borough from a zone lookup, counted per borough
and hour, accumulated into running since-midnight totals, scanned with
sliding windows for passenger outflow anomalies, and published as search
index documents.  Every operator is a DataFrame -> DataFrame function; the
same definitions serve batch tables and Structured Streaming.

Sub-packages:

* ``functions``  column expressions (field splitting, strict parsing, hashes)
* ``sources``    readers: zone lookup, trip feed, trip archive, tables
* ``operators``  cleansing, flows, windows, partials, index maintenance
* ``plans``      end-to-end batch jobs
* ``streaming``  Structured Streaming jobs over the trip feed
* ``sinks``      index documents, bulk requests, topic and table writers
"""

from tripflow.params import FlowParams

__all__ = ["FlowParams"]
