"""Erase personal data from stored tables on request."""
