"""Warehouse tables and the appends, upserts and SCD merges that maintain them."""
