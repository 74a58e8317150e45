SELECT billing_month, sum(subscriber_orders)::BIGINT AS subscriber_orders,
       sum(non_subscriber_orders)::BIGINT AS non_subscriber_orders,
       100 * avg(subscriber_revenue_share) AS subscriber_share_pct
FROM rpt_revenue_by_segment GROUP BY ALL
