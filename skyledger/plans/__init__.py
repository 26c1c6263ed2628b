"""Warehouse jobs: load, build, refresh, retention and archiving."""
