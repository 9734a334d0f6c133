"""Batch jobs that persist their results. Each is idempotent and safe to rerun after a partial failure."""
