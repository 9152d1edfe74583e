"""Idempotent batch jobs that write tables. Each is safe to rerun after success or failure."""
