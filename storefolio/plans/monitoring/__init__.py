"""Pipeline monitoring and data quality checks."""
