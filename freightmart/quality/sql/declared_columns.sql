-- The columns of the operational tables. `?` marks an optional one, `>` the table it refers to.
WITH declarations (table_name, entries) AS (
    VALUES
        ('client_accounts', ['client_id id', 'company_name str(200)', 'contact_name str(100)?',
            'email str(150)', 'phone str(20)?', 'address string?', 'city str(100)?',
            'country str(100)', 'created_at ts', 'updated_at ts?', 'version int']),
        ('warehouses', ['warehouse_id id', 'name str(150)', 'address string', 'city str(100)',
            'country str(100)', 'capacity_m3 dec(10,2)', 'is_active boolean', 'updated_at ts?',
            'version int']),
        ('employees', ['employee_id id', 'first_name str(100)', 'last_name str(100)',
            'role str(50)', 'email str(150)', 'phone str(20)?', 'hired_at date',
            'is_active boolean', 'updated_at ts?', 'version int']),
        ('vehicles', ['vehicle_id id', 'plate_number str(20)', 'model str(100)', 'type str(50)',
            'capacity_kg dec(10,2)', 'capacity_m3 dec(10,2)', 'year smallint',
            'is_available boolean', 'assigned_driver id?>employees', 'updated_at ts?',
            'version int']),
        ('routes', ['route_id id', 'name str(150)', 'origin_city str(100)', 'dest_city str(100)',
            'distance_km dec(10,2)?', 'estimated_hours dec(6,2)?', 'updated_at ts?',
            'version int']),
        ('shipments', ['shipment_id id', 'client_id id>client_accounts',
            'vehicle_id id?>vehicles', 'route_id id?>routes', 'origin_warehouse id?>warehouses',
            'dest_warehouse id?>warehouses', 'status str(50)', 'total_weight_kg dec(10,2)?',
            'total_volume_m3 dec(10,2)?', 'scheduled_date date', 'delivered_at ts?',
            'notes string?', 'created_at ts', 'updated_at ts?', 'version int']),
        ('shipment_items', ['item_id id', 'shipment_id id>shipments', 'description str(255)',
            'quantity int', 'weight_kg dec(10,3)', 'volume_m3 dec(10,3)?', 'is_fragile boolean',
            'is_hazardous boolean', 'declared_value dec(12,2)?']),
        ('delivery_events', ['event_id id', 'shipment_id id>shipments',
            'employee_id id?>employees', 'event_type str(80)', 'location str(200)?',
            'notes string?', 'occurred_at ts']),
        ('invoices', ['invoice_id id', 'shipment_id id>shipments', 'client_id id>client_accounts',
            'amount dec(12,2)', 'currency str(3)', 'issued_at date', 'due_at date',
            'paid_at date?', 'status str(20)', 'updated_at ts?', 'version int']),
        ('warehouse_inventory', ['inventory_id id', 'warehouse_id id>warehouses',
            'item_id id>shipment_items', 'stored_at ts', 'removed_at ts?', 'slot_label str(50)?',
            'updated_at ts?', 'version int'])
)
SELECT table_name, list_position(entries, entry) AS position,
       split_part(entry, ' ', 1) AS column_name, regexp_extract(entry, ' ([^?>]+)', 1) AS type,
       try_cast(regexp_extract(entry, 'str[(]([0-9]+)', 1) AS INT) AS max_length,
       NOT contains(entry, '?') AS required, nullif(split_part(entry, '>', 2), '') AS parent
FROM declarations, unnest(entries) AS columns (entry)
