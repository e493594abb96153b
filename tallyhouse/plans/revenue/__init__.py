"""Purchase and revenue metrics."""
