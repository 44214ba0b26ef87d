"""Jobs: bronze ingestion, silver upserts, the whole landing-to-silver flow,
quality checks written as tables, and user state from event files."""
