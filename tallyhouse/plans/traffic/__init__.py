"""Event volume and distribution."""
