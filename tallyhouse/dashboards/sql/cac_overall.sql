SELECT avg(ltv_to_first_order_ratio) AS avg_ltv_cac, avg(estimated_payback_months) AS avg_payback,
       avg(avg_predicted_12m_ltv) AS avg_predicted_ltv
FROM rpt_cac_and_payback HAVING count(*) > 0
