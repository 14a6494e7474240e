"""Readers and writers: tables, raw CSV lines, JSON documents, snapshots."""
