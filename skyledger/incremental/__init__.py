"""Incremental warehouse updates between full refreshes, and previews of what a refresh would change."""
