"""Readers and writers: declared-schema table loads, file formats, catalog tables, streams."""
