"""Tenant management, isolation, export and erasure."""
