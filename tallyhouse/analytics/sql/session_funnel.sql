-- Each session is spelled out as a word with a letter per step, and the word is matched.
WITH paths AS (
    SELECT date_trunc('month', arg_min(event_date, session_event_rank))::DATE AS session_month,
           arg_min(acquisition_channel, session_event_rank) AS acquisition_channel,
           string_agg(CASE event_type WHEN 'product' THEN 'v' WHEN 'cart' THEN 'c'
                                      WHEN 'purchase' THEN 'p' ELSE '.' END,
                      '' ORDER BY session_event_rank) AS path
    FROM slv_events WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT session_month, acquisition_channel, count(*) AS sessions,
       count(*) FILTER (path LIKE '%v%') AS viewed, count(*) FILTER (path LIKE '%v%c%') AS carted,
       count(*) FILTER (path LIKE '%v%c%p%') AS purchased,
       count(*) FILTER (path LIKE '%p%') AS converted, converted / sessions AS conversion_rate
FROM paths GROUP BY session_month, acquisition_channel
