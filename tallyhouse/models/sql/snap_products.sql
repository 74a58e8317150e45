-- Every entity's state at every run, null where it is missing. A version lasts until it differs.
WITH copies AS (
    SELECT * FROM product_extracts WHERE extracted_at < (SELECT run_time FROM run_constants)
    UNION
    SELECT *, (SELECT run_time FROM run_constants) FROM products
), seen AS (
    SELECT id AS product_id,
           nullif(lower(regexp_replace(name, padding, '', 'g')), '') AS product_name,
           nullif(lower(regexp_replace(category, padding, '', 'g')), '') AS category,
           nullif(lower(regexp_replace(brand, padding, '', 'g')), '') AS brand,
           nullif(lower(regexp_replace(department, padding, '', 'g')), '') AS department,
           sku, cost, retail_price, retail_price - cost AS standard_margin,
           standard_margin / nullif(retail_price, 0) AS standard_margin_pct,
           distribution_center_id, distribution_center_name,
           extracted_at
    FROM copies
    LEFT JOIN brz_distribution_centers USING (distribution_center_id)
    JOIN run_constants ON true
), states AS (
    SELECT product_id, extracted_at,
           CASE WHEN seen.product_id IS NOT NULL THEN
               to_json(row(product_name, category, brand, retail_price, cost))::VARCHAR
           END AS checked
    FROM (SELECT DISTINCT product_id FROM seen)
    JOIN (SELECT extracted_at FROM seen UNION SELECT run_time FROM run_constants) ON true
    LEFT JOIN seen USING (product_id, extracted_at)
), changes AS (
    SELECT product_id, extracted_at FROM states
    QUALIFY checked
        IS DISTINCT FROM lag(checked) OVER (PARTITION BY product_id ORDER BY extracted_at)
), periods AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY product_id ORDER BY extracted_at) AS valid_to
    FROM changes
)
SELECT seen.* EXCLUDE (extracted_at), md5(product_id || '-' || epoch_us(extracted_at)) AS scd_id,
       extracted_at AS updated_at, extracted_at AS valid_from, valid_to
FROM seen JOIN periods USING (product_id, extracted_at)
