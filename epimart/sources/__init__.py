"""Readers and parsers for source data.

Parsers do not raise on invalid input. They add a ``reason`` column, null for valid rows, so that
parsing and validation happen in a single pass.
"""
