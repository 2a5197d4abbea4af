"""Readers and writers for data directories, text files, topics and catalog tables."""
