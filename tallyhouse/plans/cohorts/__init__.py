"""Cohort retention and revenue."""
