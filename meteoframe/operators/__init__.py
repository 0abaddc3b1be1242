"""Reusable DataFrame operators: daily aggregates, hourly rollups, sequences."""
