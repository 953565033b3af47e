"""Transformations that derive the dimensional warehouse tables from the operational tables."""
