"""Incremental jobs on Structured Streaming.

Every stream keeps its progress and state in a checkpoint folder and writes
each micro-batch to its own ``batch=N`` folder, replacing it if the batch is
replayed after a failure.  A restart therefore resumes at the first
unprocessed input without counting any row twice.
"""
