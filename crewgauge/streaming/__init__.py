"""Structured Streaming jobs for the nightly snapshot change feed.

The feed has at-least-once delivery, and changes can arrive weeks late. A watermark would drop these
rows, and without one the state store would grow unbounded. These jobs therefore keep their state in
regular tables and make each micro-batch idempotent: replaying a batch from the checkpoint produces
the same tables, regardless of where it was interrupted.

Each job returns a ``DataStreamWriter``. Pass it to ``run_available_now``, or start it with a custom trigger.
"""
