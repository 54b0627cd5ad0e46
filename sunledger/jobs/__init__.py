"""Batch jobs that modify stored data. Each job takes paths and is idempotent."""
