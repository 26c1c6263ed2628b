"""Data quality: declarative model tests, audits of loaded tables, and quarantine handling."""
