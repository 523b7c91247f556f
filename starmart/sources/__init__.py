"""Readers and writers: stored tables, staged CSV lines, JSON Lines snapshots, CSV and JDBC."""
