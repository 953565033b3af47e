"""Derive expected records from the operational tables and reconcile them with actual records."""
