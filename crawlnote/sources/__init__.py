"""Readers and writers: partitioned and manifest scans, lenient TSV, feeds and result sinks."""
