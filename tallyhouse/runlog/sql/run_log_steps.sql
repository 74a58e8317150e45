WITH fields AS (
    SELECT *, coalesce(entry ->> 'unique_id', '') AS id,
           try_cast(entry ->> 'execution_time' AS DOUBLE) AS taken,
           json_extract_string(entry, '$.timing[*].started_at') AS starts,
           json_extract_string(entry, '$.timing[*].completed_at') AS ends
    FROM step_entries
)
SELECT invocation_id, step_index, log_id, id AS model_unique_id,
       if(contains(id, '.'), split_part(id, '.', 1), 'unknown') AS resource_type,
       if(id = '', 'unknown', split_part(id, '.', -1)) AS model_name,
       coalesce(entry ->> 'status', 'unknown') AS status,
       entry ->> '$.config.materialized' AS materialization, entry ->> 'message' AS error_message,
       list_min([try_cast(if(t ~ '.*T.*[Z+-].*', t, t || 'Z') AS TIMESTAMPTZ) FOR t IN starts])
           AS node_started_at,
       list_max([try_cast(if(t ~ '.*T.*[Z+-].*', t, t || 'Z') AS TIMESTAMPTZ) FOR t IN ends])
           AS node_completed_at,
       CASE WHEN taken IS NULL THEN 0 WHEN isfinite(taken) THEN taken END AS execution_time_seconds
FROM fields
