"""User and ticket models, built on aggregated features and trained with Spark ML."""
