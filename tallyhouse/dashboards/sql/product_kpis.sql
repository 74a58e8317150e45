SELECT count(*) AS total_products, coalesce(sum(total_units_sold), 0)::BIGINT AS total_units,
       avg(avg_gross_margin_pct) AS avg_gross_margin, avg(return_rate) AS avg_return_rate
FROM rpt_product_analytics
