SELECT *, round(sum(total_revenue) OVER (PARTITION BY category), 6) AS category_revenue,
       median(avg_margin) OVER () AS median_margin
FROM (
    SELECT category, department,
           coalesce(sum(total_revenue::DECIMAL(38, 6)), 0)::DOUBLE AS total_revenue,
           sum(total_units_sold)::BIGINT AS total_units, avg(avg_gross_margin_pct) AS avg_margin
    FROM rpt_product_analytics
    WHERE category IS NOT NULL AND department IS NOT NULL
    GROUP BY ALL
)
