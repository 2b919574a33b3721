"""Readers and writers: file folders (with zero-length files), run reports, projection files."""
