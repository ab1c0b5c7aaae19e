"""Batch jobs. Each reads from and writes to storage, so it can run independently."""
