SELECT count(*) AS customers, avg(observed_ltv) AS avg_observed_ltv,
       median(observed_ltv) AS median_observed_ltv,
       avg(predicted_12m_ltv) AS avg_predicted_12m_ltv, avg(tenure_months) AS avg_tenure_months
FROM buyers
