SELECT acquisition_channel, customer_segment, count(*) AS customers,
       avg(predicted_12m_ltv) AS avg_predicted_ltv
FROM buyers GROUP BY ALL
