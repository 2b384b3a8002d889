"""Readers and writers: stored tables, the raw event log, spend snapshots, old exports."""
