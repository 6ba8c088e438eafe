"""Reporting data mart: yearly payments, bills, tickets and traffic per customer segment."""
