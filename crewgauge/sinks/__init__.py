"""Data sinks: table writes, idempotent appends, upserts and the run audit log."""
