"""Injury reports: absence periods, salary cost and injury types."""
