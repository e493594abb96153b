"""Data quality audits."""
