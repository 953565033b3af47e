"""Bulk inserts, updates and deletes on the operational tables, with constraint enforcement."""
