"""The Data Vault model, its upstream layers, and its load and maintenance jobs."""
