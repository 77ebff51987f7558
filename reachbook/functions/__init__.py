"""Column expressions for statuses, cells, phones, names and timestamps."""
