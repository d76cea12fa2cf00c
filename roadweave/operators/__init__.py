"""Table-level jobs from DataFrames to DataFrames."""
