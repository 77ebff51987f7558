"""Persisted tables that are updated incrementally by merging each new batch of rows."""
