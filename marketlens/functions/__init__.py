"""Column expressions and declared schemas shared by all jobs."""
