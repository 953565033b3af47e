"""Reports on clients, revenue, shipments and employees. No currency conversion is applied."""
