"""Read input tables and source CSV files, and publish results."""
