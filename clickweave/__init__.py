"""clickweave: clickstream analytics as Spark DataFrame jobs.

The package turns raw click logs, topic records and text files into typed
tables, and computes page views, unique visitors, top-N pages, sessions, count
windows, running per-user values and late-data corrections over them, in batch
and in Structured Streaming.  Every function takes and returns DataFrames;
column names, durations and N are parameters.

Subpackages:

* ``functions``  column expressions (parsing, tokenising, time text, buckets)
* ``sources``    readers for click tables, log lines, topics and generated clicks
* ``operators``  batch operators (windows, ranking, running values, lateness ...)
* ``streaming``  Structured Streaming jobs with checkpointed state
* ``sinks``      writers to files, SQL tables, key-value hashes, search indexes
* ``plans``      end-to-end jobs over a folder of input tables
"""

__all__ = ["functions", "sources", "operators", "streaming", "sinks", "plans"]
