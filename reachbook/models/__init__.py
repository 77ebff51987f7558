"""Spark ML models for call reach, payment propensity and contact segmentation."""
