"""Models evaluated on a holdout period."""
