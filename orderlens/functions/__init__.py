"""Shared column expressions for parsing, money, dates and order statuses."""
