"""Schemas, validation rules and readers for the five source systems."""
