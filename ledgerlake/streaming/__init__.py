"""Structured Streaming jobs: the change feeds read as streams and applied to
the stored state and mart in idempotent micro-batches (foreachBatch), with
checkpoints so a stopped job resumes without loss or double application."""
