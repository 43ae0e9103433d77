"""Data quality checks to run on incoming data before loading or billing."""
