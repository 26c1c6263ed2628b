"""A Spark warehouse that compares the weather on public holidays and regular days."""

__version__ = "0.1.0"
