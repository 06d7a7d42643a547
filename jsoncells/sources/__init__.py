"""Readers and writers for text files, cell tables, snapshots and reports."""
