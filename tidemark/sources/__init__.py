"""Readers and writers: change records, CSV, JDBC and the versioned table layout."""
