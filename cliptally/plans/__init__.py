"""Predefined queries over a folder containing the standard tables.

Each query takes (spark, folder) and returns a DataFrame. Queries that write or stream use a new
scratch location and return the output read back from it. Queries that can be expressed in SQL have
a matching DuckDB statement defined next to them, and the tests compare the two results.
"""
