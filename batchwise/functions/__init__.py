"""Column expressions shared by the jobs: dates, names and statistics."""
