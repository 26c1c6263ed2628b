"""The thirteen warehouse models: staging, the silver table, the star schema and the marts."""
