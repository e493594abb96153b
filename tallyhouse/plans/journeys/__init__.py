"""Sessions, funnels and paths."""
