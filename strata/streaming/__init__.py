"""Structured Streaming versions of the incremental jobs. Every query runs with
``trigger(availableNow=True)`` by default, so a scheduler can run it like a batch job that
processes whatever arrived since the last run and stops; positions live in checkpoints."""
