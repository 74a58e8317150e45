SELECT revenue_month, user_id, orders_in_month, monthly_revenue
FROM rpt_mrr WHERE mrr_movement_type <> 'churned'
