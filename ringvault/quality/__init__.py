"""Data quality checks for source data and loaded warehouse tables."""
