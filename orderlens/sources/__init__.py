"""Readers and writers: CSV exports, parameter documents, JDBC, versioned tables."""
