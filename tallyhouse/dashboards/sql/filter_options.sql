SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value) AS sort_position
FROM (
    SELECT 'category' AS filter_name, category AS option_value FROM rpt_revenue_by_segment
    UNION
    SELECT 'customer_segment', customer_segment FROM rpt_revenue_by_segment
)
WHERE option_value IS NOT NULL
