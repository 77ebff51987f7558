"""Identity resolution across phones, names and import rows."""
