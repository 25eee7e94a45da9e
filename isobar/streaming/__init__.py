"""Structured Streaming jobs over landed files.

Every job reads a landing folder with Spark's file source (files are taken
in arrival order, a bounded number per trigger), keeps its progress and
state in a checkpoint folder, and writes through a sink that survives a
stop and restart without losing or repeating rows: Spark's exactly-once
file sink, or ``foreachBatch`` writers keyed by the epoch id.
"""
