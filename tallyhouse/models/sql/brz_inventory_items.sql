SELECT id AS inventory_item_id, * EXCLUDE (id), timezone('UTC', created_at)::DATE AS created_date
FROM inventory_items
