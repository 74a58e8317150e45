SELECT product_id,
       nullif(lower(regexp_replace(product_name, padding, '', 'g')), '') AS product_name,
       nullif(lower(regexp_replace(category, padding, '', 'g')), '') AS category,
       nullif(lower(regexp_replace(brand, padding, '', 'g')), '') AS brand,
       nullif(lower(regexp_replace(department, padding, '', 'g')), '') AS department,
       sku, cost, retail_price, retail_price - cost AS standard_margin,
       standard_margin / nullif(retail_price, 0) AS standard_margin_pct,
       distribution_center_id, distribution_center_name
FROM brz_products
LEFT JOIN brz_distribution_centers USING (distribution_center_id)
JOIN run_constants ON true
