"""Running streams as incremental jobs, and named flows into one table."""
