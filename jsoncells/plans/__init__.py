"""Batch jobs: each reads its input, applies operators, writes its outputs and reports counters.

A cell table is specified as a directory path, or as ``table:NAME`` for a bucketed table in the catalog.
"""
