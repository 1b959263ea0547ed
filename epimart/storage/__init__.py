"""Storage layer: the landing store for raw files and the warehouse for tables.

Existing data is never overwritten or deleted. New data is written alongside it and then swapped in.
"""
