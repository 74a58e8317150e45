WITH stages AS (
    SELECT order_month, country, unnest(['ship', 'deliver']) AS stage,
           unnest([hours_to_ship, hours_to_deliver]) AS taken
    FROM slv_orders LEFT JOIN slv_users USING (user_id)
), measured AS (
    SELECT order_month, country, stage, count(*) AS total_orders,
           count(*) FILTER (taken >= 0) AS measured_orders,
           count(*) FILTER (taken < 0) AS negative_orders,
           list(taken ORDER BY taken) FILTER (taken >= 0) AS times
    FROM stages GROUP BY ALL
)
SELECT * EXCLUDE (times), list_avg(times) AS avg_hours,
       times[(measured_orders * 50 + 99) // 100] AS median_hours,
       times[(measured_orders * 95 + 99) // 100] AS p95_hours
FROM measured
