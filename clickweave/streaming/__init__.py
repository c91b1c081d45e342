"""Structured Streaming jobs.

Two kinds:

* native stateful aggregations (running totals, word counts, session
  windows, top-N with a watermark), where Spark's state store and
  checkpoint give exactly-once results;
* jobs whose result must not depend on where micro-batches are cut (a
  watermark that advances after every click, count windows, late-data
  corrections).  They run in ``foreachBatch`` and keep their state as small
  tables versioned by batch id under the checkpoint folder; every output
  of batch N is overwritten as a whole when N is retried, so a restart
  neither loses nor repeats results.
"""
