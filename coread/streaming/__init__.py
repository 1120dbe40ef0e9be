"""Structured Streaming jobs that incrementally update tables as files arrive.

Reads arrive days late and device clocks can be years off, yet every read must count, so no job applies a
watermark unless configured to. Job state lives in Spark's state store, where a micro-batch accesses only
its own keys, and only changed rows are written to the output tables. The cost of a batch therefore scales
with its size rather than with the history. A batch that is replayed after a restart is never double-counted.
"""
