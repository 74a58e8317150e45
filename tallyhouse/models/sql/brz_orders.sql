SELECT *, timezone('UTC', created_at)::DATE AS created_date FROM shop_orders
