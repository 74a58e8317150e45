SELECT cohort_month, acquisition_channel, customer_segment, new_subscribers,
       ltv_to_first_order_ratio, estimated_payback_months,
       round_even(ltv_to_first_order_ratio, 2) > 3 AS ratio_healthy,
       round_even(estimated_payback_months, 1) < 12 AS payback_healthy
FROM rpt_cac_and_payback
