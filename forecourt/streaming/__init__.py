"""Structured Streaming jobs whose stored results always match the batch model on the rows processed so far.

The jobs use no watermarks because corrections can arrive years late and must still be applied. Each job keeps
its checkpoint and tables in one folder and writes through ``sources.versions``, so replaying a micro-batch
after a failure is idempotent.
"""
