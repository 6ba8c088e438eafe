"""A telecom data warehouse on Spark: yearly Data Vault loads, a report mart and analytics."""

__version__ = "0.1.0"
