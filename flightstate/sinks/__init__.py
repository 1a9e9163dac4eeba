"""Data sinks. Writes are idempotent, so task retries and job reruns do not create duplicates."""
