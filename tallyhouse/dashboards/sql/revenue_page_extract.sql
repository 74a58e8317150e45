WITH kept AS (
    SELECT NULL::VARCHAR AS segment_filter, NULL::VARCHAR AS category_filter, *
    FROM rpt_revenue_by_segment
    UNION ALL
    SELECT customer_segment, NULL, * FROM rpt_revenue_by_segment WHERE customer_segment IS NOT NULL
    UNION ALL
    SELECT NULL, category, * FROM rpt_revenue_by_segment WHERE category IS NOT NULL
    UNION ALL
    SELECT customer_segment, category, * FROM rpt_revenue_by_segment
    WHERE customer_segment IS NOT NULL AND category IS NOT NULL
),
chosen AS (
    SELECT {'segment': segment_filter, 'category': category_filter} AS selection, *,
           total_revenue::DECIMAL(38, 6) AS revenue, total_gross_margin::DECIMAL(38, 6) AS margin
    FROM kept
),
channels AS (SELECT * FROM chosen WHERE acquisition_channel IS NOT NULL),
panels AS (
    SELECT selection, 'segment_revenue_trend' AS panel, billing_month, customer_segment AS label,
           sum(revenue)::DOUBLE AS amount
    FROM chosen WHERE customer_segment IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT selection, 'margin_by_category' AS panel, category AS label,
           sum(revenue)::DOUBLE AS amount,
           100 * sum(margin)::DOUBLE / nullif(sum(revenue)::DOUBLE, 0) AS pct
    FROM chosen WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT * FROM (
        SELECT selection, 'top_countries' AS panel, country AS label, sum(revenue)::DOUBLE AS amount
        FROM chosen WHERE country IS NOT NULL GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY selection ORDER BY amount DESC, label) <= 40
    UNION ALL BY NAME
    SELECT selection, 'subscriber_order_mix' AS panel, billing_month,
           sum(subscriber_orders)::BIGINT AS subscriber_orders,
           sum(non_subscriber_orders)::BIGINT AS non_subscriber_orders,
           100 * avg(subscriber_revenue_share) AS pct
    FROM chosen GROUP BY ALL
    UNION ALL BY NAME
    SELECT selection, 'channel_revenue_matrix' AS panel, months.billing_month,
           acquisition_channel AS label,
           sum(if(channels.billing_month = months.billing_month, revenue, 0))::DOUBLE AS amount
    FROM channels JOIN (SELECT DISTINCT selection, billing_month FROM channels) months USING (selection)
    GROUP BY ALL
)
SELECT selection.segment AS segment_filter, selection.category AS category_filter, panel,
       billing_month, label, amount AS total_revenue, pct, subscriber_orders, non_subscriber_orders
FROM panels
