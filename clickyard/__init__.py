"""clickyard: click-stream analytics on Spark DataFrames and Structured Streaming.

The library turns a partitioned log of JSON click messages into link counts,
time-windowed views, running totals, an indexed archive of raw messages and
keyed session counters.  Every job is a DataFrame plan; streaming jobs use
``foreachBatch`` sinks that are safe to replay after a failure.

Layout:

* ``functions`` - column expressions (payload decoding, keys, UTC time parts).
* ``sources``   - reading the log and the stored tables, snapshot tables, archive.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs over a folder of tables, one function per report.
* ``streaming`` - Structured Streaming pipelines.
"""

from clickyard.session import build_session, work_root

__all__ = ["build_session", "work_root"]
