WITH runs AS (
    SELECT * EXCLUDE (run_results, document),
           [try_cast(if(t ~ '.*T.*[Z+-].*', t, t || 'Z') AS TIMESTAMPTZ)
            FOR t IN [run_started_at, run_completed_at]] AS stated
    FROM counted_calls
), totals AS (
    SELECT invocation_id, min(node_started_at) AS earliest, max(node_completed_at) AS latest,
           count(*) AS steps, count(*) FILTER (status IN ('success', 'pass')) AS good,
           sum(bytes_consumed_bytes)::BIGINT AS bytes
    FROM run_log_steps JOIN run_log_step_costs USING (invocation_id, step_index, status)
    GROUP BY ALL
)
SELECT invocation_id, target_name, project_id,
       coalesce(stated[1], earliest, logged_at) AS run_started_at,
       coalesce(stated[2], latest, logged_at) AS run_completed_at,
       if(good < steps OR try_cast(exit_code AS BIGINT) <> 0, 'failure', 'success') AS run_status,
       coalesce(steps, 0) AS total_steps, coalesce(good, 0) AS success_steps,
       total_steps - success_steps AS failed_steps,
       coalesce(bytes, 0) AS total_bytes_consumed_bytes,
       total_bytes_consumed_bytes / 2 ^ 20 AS total_bytes_consumed_mb,
       total_bytes_consumed_bytes / 2 ^ 30 AS total_bytes_consumed_gb,
       total_bytes_consumed_bytes / 2 ^ 40 AS total_bytes_consumed_tb,
       ci_run_id, commit_sha, git_ref, logged_at AS inserted_at
FROM runs LEFT JOIN totals USING (invocation_id)
