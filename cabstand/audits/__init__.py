"""Data quality audits for source files and loaded tables."""
