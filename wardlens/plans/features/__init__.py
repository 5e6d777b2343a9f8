"""The model table, its feature groups, and training DataFrames with time-based splits."""
