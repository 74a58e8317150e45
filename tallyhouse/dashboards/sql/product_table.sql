SELECT row_number() OVER (ORDER BY overall_revenue_rank, product_id NULLS LAST) AS list_position,
       product_id, product_name, category, department, brand, total_units_sold, total_revenue,
       avg_sale_price, 100 * avg_gross_margin_pct AS margin_pct, 100 * return_rate AS return_pct,
       revenue_rank_in_category, overall_revenue_rank
FROM rpt_product_analytics
