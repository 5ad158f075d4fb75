"""Structured Streaming jobs: incremental ledger loads and continuously updated indicators.

Every job keeps its progress and operator state in a checkpoint folder, so
a stop and restart resumes where the last committed micro-batch ended.
Sinks are exactly-once: appends go through the file sink's commit log, and
aggregates are written as a change log keyed by batch id (a replayed batch
overwrites its own folder), from which readers take the latest row per key or
add up the batches' sums.
"""
