"""Structured Streaming jobs: continuous ingest and running summaries that survive restarts.

Each job reads its source as a file stream and keeps its progress and state in a checkpoint
folder.  Appended rows go through Spark's file sink, whose commit log makes them
exactly-once.  Running aggregates are written as change logs: each micro-batch appends the
rows it updated, tagged with its batch id, and the current table is the newest row per key.
A batch replayed after a failure appends the same rows again under the same id, which the
newest-row reader absorbs, so nothing is counted twice and nothing is ever deleted.
"""
