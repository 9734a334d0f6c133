"""Output sinks. All writes are idempotent, so retrying after a failure creates no duplicates."""
