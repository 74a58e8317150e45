WITH RECURSIVE holders AS (
    SELECT user_id, 'email ' || email AS token FROM slv_users
    UNION
    SELECT user_id, 'session ' || session_id FROM web_events SEMI JOIN slv_users USING (user_id)
), pairs AS (
    SELECT DISTINCT a.user_id, b.user_id AS partner FROM holders a JOIN holders b USING (token)
), reached AS (
    SELECT user_id AS origin, user_id FROM slv_users
    UNION
    SELECT origin, partner FROM reached JOIN pairs USING (user_id)
)
SELECT user_id, group_id, count(*) OVER together AS group_size,
       (sum(lifetime_revenue::DECIMAL(38, 6)) OVER together)::DOUBLE AS group_revenue
FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN dim_users USING (user_id)
WINDOW together AS (PARTITION BY group_id)
