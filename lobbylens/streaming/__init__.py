"""Structured Streaming jobs: continuous ingest and reports that survive restarts.

Every query keeps its progress in a checkpoint folder, so stopping and
restarting it resumes after the last committed micro-batch.  The ingest and
report streams admit each game once: within a micro-batch copies are cut
before the shuffle, and games admitted by earlier batches are anti-joined away.  A replayed
batch adds nothing.  What batches write is merged as it adds up (see
:mod:`lobbylens.sources.releases`).
"""
