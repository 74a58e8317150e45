SELECT *, 100 * total_gross_margin / nullif(total_revenue, 0) AS margin_pct,
       if(round_even(margin_pct, 1) > 40, 'high',
          if(round_even(margin_pct, 1) > 25, 'medium', 'low')) AS margin_band
FROM (
    SELECT category, sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS total_revenue,
           sum(total_gross_margin::DECIMAL(38, 6))::DOUBLE AS total_gross_margin
    FROM rpt_revenue_by_segment WHERE category IS NOT NULL GROUP BY ALL
)
