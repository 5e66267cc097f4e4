"""Batch jobs. Each takes paths, reads and validates its input, writes its output and returns a `JobResult`."""
