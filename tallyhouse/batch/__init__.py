"""Batch jobs that read from a source and write to a folder or a table."""
