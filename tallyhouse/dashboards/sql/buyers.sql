SELECT * FROM rpt_customer_ltv WHERE completed_orders > 0
