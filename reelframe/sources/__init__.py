"""Readers and writers: typed TSV, catalog tables, dump lines, JSON lines, sinks."""
