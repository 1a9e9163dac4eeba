"""Batch job entry points for a scheduler. Each job writes tables idempotently and is safe to interrupt and rerun."""
