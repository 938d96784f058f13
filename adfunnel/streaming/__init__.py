"""Structured Streaming versions of the detail tables and running marts.

The raw log is read as a stream of Parquet files.  Two sink patterns are used,
each exactly-once across restarts from the checkpoint:

* Append-only detail streams write through Spark's file sink, whose commit
  log makes every micro-batch land once.
* Everything that changes as rows arrive (running counts, per-session state,
  distinct people, profile joins, device visits) is kept in tables that each
  micro-batch adds a part to (``core.BatchTable``).  A batch that runs again
  after a failure replaces exactly its own part, so nothing is lost or counted
  twice.  Parts are merged as they pile up, so a batch costs the same after a
  year as on the first day, apart from the state that its own rows touch.
"""
