"""Statistics and models for testing whether weather differs between holidays and regular days."""
