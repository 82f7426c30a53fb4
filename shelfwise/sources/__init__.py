"""Readers and writers: the six input tables and the exported report."""
