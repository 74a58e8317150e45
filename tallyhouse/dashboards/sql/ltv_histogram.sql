WITH binned AS (
    SELECT customer_segment, ltv_cap,
           1 + len([n FOR n IN range(1, 60) IF ltv_cap > 0 AND observed_ltv * 60 >= ltv_cap * n])
               AS bin_number
    FROM (SELECT *, quantile_cont(observed_ltv, 0.99) OVER () AS ltv_cap FROM buyers)
    WHERE observed_ltv <= ltv_cap
)
SELECT customer_segment, bin_number, ltv_cap * (bin_number - 1) / 60 AS bin_low,
       ltv_cap * bin_number / 60 AS bin_high, ltv_cap, count(*) AS customers
FROM binned GROUP BY ALL
