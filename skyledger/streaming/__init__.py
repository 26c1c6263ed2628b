"""Streaming versions of the ingestion and mart jobs, which restart without data loss or duplicates.

Corrections can arrive years after the observation date, so lateness is unbounded and no watermark could safely
evict state. The jobs therefore use no state store. They persist state in warehouse tables instead, which are
compressed, can be read by year and can be queried like any other table.
"""
