"""Test helpers: data builders and pure-Python reference implementations of every query."""
