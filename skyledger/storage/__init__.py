"""Storage for results: tables with atomic commits, the layered warehouse and shared scratch space."""
