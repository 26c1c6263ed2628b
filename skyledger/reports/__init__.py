"""Reports on the raw tables, the fact table and the marts, each implemented as a DataFrame transformation."""
