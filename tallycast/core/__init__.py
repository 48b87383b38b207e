"""Domain-independent utilities for sessions, files, scratch space and DataFrames."""
