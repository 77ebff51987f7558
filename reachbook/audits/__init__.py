"""Data quality audits of the inputs and of issues masked by the report's business rules."""
