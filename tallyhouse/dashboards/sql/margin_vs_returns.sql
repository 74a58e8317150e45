SELECT category, 100 * avg(avg_gross_margin_pct) AS margin_pct,
       100 * avg(return_rate) AS return_pct,
       coalesce(sum(total_revenue::DECIMAL(38, 6)), 0)::DOUBLE AS total_revenue,
       sum(total_units_sold)::BIGINT AS total_units
FROM rpt_product_analytics WHERE category IS NOT NULL GROUP BY ALL
