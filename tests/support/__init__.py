"""Test row factories and result comparison helpers."""
