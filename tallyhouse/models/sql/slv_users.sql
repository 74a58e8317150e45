SELECT id AS user_id,
       nullif(lower(regexp_replace(first_name, padding, '', 'g')), '') AS first_name,
       nullif(lower(regexp_replace(last_name, padding, '', 'g')), '') AS last_name,
       nullif(lower(regexp_replace(email, padding, '', 'g')), '') AS email,
       age,
       nullif(lower(regexp_replace(gender, padding, '', 'g')), '') AS gender,
       nullif(lower(regexp_replace(state, padding, '', 'g')), '') AS state,
       nullif(lower(regexp_replace(city, padding, '', 'g')), '') AS city,
       nullif(lower(regexp_replace(country, padding, '', 'g')), '') AS country,
       postal_code, latitude, longitude, traffic_source AS raw_traffic_source, created_at,
       coalesce(normalized_channel, 'unknown') AS acquisition_channel,
       coalesce(is_paid, false) AS is_paid_acquisition,
       CASE WHEN age IS NULL OR age >= 55 THEN 'boomer_plus' WHEN age >= 40 THEN 'gen_x'
            WHEN age >= 25 THEN 'millennial' ELSE 'gen_z' END AS age_band,
       date_trunc('month', timezone('UTC', created_at))::DATE AS cohort_month
FROM shop_users
LEFT JOIN channel_entries ON source = lower(traffic_source)
JOIN run_constants ON true
