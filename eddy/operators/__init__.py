"""Batch DataFrame operators. Each takes and returns DataFrames so jobs compose
them with ``DataFrame.transform``; most also work unchanged on streams."""
