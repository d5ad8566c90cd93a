"""Structured Streaming jobs over the landed feed and synthetic runs.

Every job reads a replayable file source, keeps its progress in a checkpoint
folder, and writes sinks that tolerate a replayed micro-batch: either Spark's
own exactly-once file sink, or tables in parts whose log names the attempt that
counts (:mod:`gemfeed.streaming.batch_table`).  A stopped job resumes from its
checkpoint without losing or repeating rows.
"""
