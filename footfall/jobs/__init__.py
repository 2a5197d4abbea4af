"""Batch jobs that read and write files, topics and tables."""
