"""Input tables and readers that parse raw feed responses into bronze rows."""
