"""Graph analytics on cities, warehouses and client accounts."""
