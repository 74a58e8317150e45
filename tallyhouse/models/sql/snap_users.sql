-- Every entity's state at every run, null where it is missing. A version lasts until it differs.
WITH copies AS (
    SELECT * FROM user_extracts WHERE extracted_at < (SELECT run_time FROM run_constants)
    UNION
    SELECT *, (SELECT run_time FROM run_constants) FROM shop_users
), seen AS (
    SELECT id AS user_id,
           nullif(lower(regexp_replace(email, padding, '', 'g')), '') AS email,
           nullif(lower(regexp_replace(first_name, padding, '', 'g')), '') AS first_name,
           nullif(lower(regexp_replace(last_name, padding, '', 'g')), '') AS last_name,
           nullif(lower(regexp_replace(state, padding, '', 'g')), '') AS state,
           nullif(lower(regexp_replace(city, padding, '', 'g')), '') AS city,
           nullif(lower(regexp_replace(country, padding, '', 'g')), '') AS country,
           traffic_source AS raw_traffic_source,
           coalesce(normalized_channel, 'unknown') AS acquisition_channel,
           date_trunc('month', timezone('UTC', created_at))::DATE AS cohort_month,
           CASE WHEN age IS NULL OR age >= 55 THEN 'boomer_plus' WHEN age >= 40 THEN 'gen_x'
                WHEN age >= 25 THEN 'millennial' ELSE 'gen_z' END AS age_band,
           created_at,
           extracted_at
    FROM copies
    LEFT JOIN channel_entries ON source = lower(traffic_source)
    JOIN run_constants ON true
), states AS (
    SELECT user_id, extracted_at,
           CASE WHEN seen.user_id IS NOT NULL THEN
               to_json(row(email, first_name, last_name, state, city, country,
                           raw_traffic_source))::VARCHAR
           END AS checked
    FROM (SELECT DISTINCT user_id FROM seen)
    JOIN (SELECT extracted_at FROM seen UNION SELECT run_time FROM run_constants) ON true
    LEFT JOIN seen USING (user_id, extracted_at)
), changes AS (
    SELECT user_id, extracted_at FROM states
    QUALIFY checked IS DISTINCT FROM lag(checked) OVER (PARTITION BY user_id ORDER BY extracted_at)
), periods AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY user_id ORDER BY extracted_at) AS valid_to
    FROM changes
)
SELECT seen.* EXCLUDE (extracted_at), md5(user_id || '-' || epoch_us(extracted_at)) AS scd_id,
       extracted_at AS updated_at, extracted_at AS valid_from, valid_to
FROM seen JOIN periods USING (user_id, extracted_at)
