"""Structured Streaming versions of the incremental jobs.

Sources are folders of files read with a declared schema; every query keeps
its progress and state in a checkpoint folder, so a stopped job restarts
where it left off without losing or repeating rows. Aggregates are written
as a changelog (one folder per micro-batch, replaced if the batch is
replayed) and read back as the latest row per key.
"""
