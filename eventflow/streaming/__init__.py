"""Structured Streaming forms of the jobs.

Every query here reads a replayable source with a fixed schema, keeps its
progress and state under a checkpoint folder, and writes through a sink
that is idempotent per micro-batch, so a stopped query restarted from its
checkpoint neither loses nor repeats input.
"""
