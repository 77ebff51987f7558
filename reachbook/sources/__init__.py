"""Readers for loaded tables and for raw CSV and XLSX exports."""
