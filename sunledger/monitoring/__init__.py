"""Data collection health reports: runs, buffers, polls and payloads."""
