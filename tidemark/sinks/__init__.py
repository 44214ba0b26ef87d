"""Where tables live: Parquet directories registered in the catalog."""
