SELECT billing_month, customer_segment, category AS category_filter,
       sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS total_revenue
FROM rpt_revenue_by_segment
WHERE customer_segment IS NOT NULL
GROUP BY billing_month, customer_segment, ROLLUP (category)
HAVING category IS NOT NULL OR grouping(category) = 1
