"""Readers and writers: raw line tables, XML page records, text and table sinks."""
