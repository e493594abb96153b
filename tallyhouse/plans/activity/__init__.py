"""Active users over time."""
