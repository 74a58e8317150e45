SELECT cohort_month, acquisition_channel, avg(avg_predicted_12m_ltv) AS avg_predicted_12m_ltv,
       avg(rfm_composite_score) AS rfm_composite_score
FROM rpt_cac_and_payback GROUP BY ALL
