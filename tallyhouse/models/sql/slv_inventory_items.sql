SELECT inventory_item_id, product_id,
       nullif(lower(regexp_replace(product_category, padding, '', 'g')), '') AS product_category,
       nullif(lower(regexp_replace(product_name, padding, '', 'g')), '') AS product_name,
       nullif(lower(regexp_replace(product_brand, padding, '', 'g')), '') AS product_brand,
       nullif(lower(regexp_replace(product_department, padding, '', 'g')), '')
           AS product_department,
       product_sku, product_retail_price, product_distribution_center_id, cost, created_at, sold_at,
       created_date, sold_at IS NOT NULL AS is_sold,
       coalesce(timezone('UTC', sold_at)::DATE, today) - created_date AS days_in_inventory
FROM brz_inventory_items
JOIN run_constants ON true
