"""eddy: batch and streaming analytics jobs on Spark DataFrames.

Subpackages:

* ``sources``: table loading, file readers, JDBC and message-log decoding
* ``functions``: column expressions for time windows and text
* ``operators``: reusable DataFrame operators (running aggregates, windows,
  lateness, changelogs, keyed tables, metric series)
* ``plans``: the batch jobs, one function of ``(spark, data_dir)`` each
* ``streaming``: Structured Streaming jobs and idempotent sinks
"""
