"""Structured Streaming jobs: ingest to the raw zone, running RFM and running sentiment.

Streams read table folders (or single files) with the file source, so files
are taken in arrival order and a checkpoint records which were processed.
Aggregating streams run in update mode and append each micro-batch's updated
rows to a changelog partitioned by batch id; a replayed batch overwrites its
own partition, so restarts neither lose nor double rows. The current table is
the latest changelog row per key.
"""
