"""Rollup refreshes, retention and backups."""
