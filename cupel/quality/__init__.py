"""Data quality checks, source profiling and run history analysis."""
