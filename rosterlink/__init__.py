"""Staged loads and name-based record linkage on Spark DataFrames."""

__version__ = "0.1.0"
