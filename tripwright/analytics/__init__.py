"""Reports on events and trips. Each takes DataFrames and returns a DataFrame."""
