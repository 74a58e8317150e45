SELECT acquisition_channel, sum(new_subscribers)::BIGINT AS new_subscribers,
       avg(estimated_payback_months) AS avg_payback, avg(ltv_to_first_order_ratio) AS avg_ltv_cac,
       avg(avg_predicted_12m_ltv) AS avg_predicted_ltv, avg(rfm_composite_score) AS avg_rfm,
       if(round_even(avg_payback, 1) <= 6, 'fast',
          if(round_even(avg_payback, 1) <= 12, 'medium', 'slow')) AS payback_band
FROM rpt_cac_and_payback GROUP BY ROLLUP (acquisition_channel) HAVING count(*) > 0
