"""Validate raw export files and load their rows into tables."""
