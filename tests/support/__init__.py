"""Synthetic test data and reference implementations used to check results."""
