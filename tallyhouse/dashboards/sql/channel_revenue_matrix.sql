WITH known AS (SELECT * FROM rpt_revenue_by_segment WHERE acquisition_channel IS NOT NULL)
SELECT acquisition_channel, billing_month,
       coalesce(sum(total_revenue::DECIMAL(38, 6)), 0)::DOUBLE AS total_revenue
FROM (SELECT DISTINCT acquisition_channel FROM known)
JOIN (SELECT DISTINCT billing_month FROM known) ON true
LEFT JOIN known USING (acquisition_channel, billing_month)
GROUP BY ALL
