"""Structured Streaming jobs that update tables incrementally as source files arrive.

Corrections can arrive years late, so the jobs use no watermarks and never drop late data. Long-lived
state is persisted in tables rather than in executor state. The final result is independent of file
arrival order and micro-batch boundaries. Tables that a job does not stream are read as static
snapshots when it starts.
"""
