"""Jobs: each reads its inputs from a data folder, runs one plan and returns a DataFrame."""
