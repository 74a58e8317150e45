SELECT row_number() OVER (ORDER BY total_revenue DESC, country) AS country_rank, *
FROM (
    SELECT country, sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS total_revenue
    FROM rpt_revenue_by_segment WHERE country IS NOT NULL GROUP BY ALL
)
QUALIFY country_rank <= 40
