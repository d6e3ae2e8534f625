"""Reusable DataFrame operators with no tariff knowledge."""
