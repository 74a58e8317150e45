SELECT date_trunc('month', timezone('UTC', run_started_at))::DATE AS run_month, target_name,
       model_name, count(*) AS executions,
       count(*) FILTER (status NOT IN ('success', 'pass')) AS failed_executions,
       sum(bytes_consumed_bytes)::BIGINT AS total_bytes,
       sum(execution_time_seconds) AS total_seconds, max(execution_time_seconds) AS max_seconds,
       rank() OVER (PARTITION BY run_month, target_name ORDER BY total_bytes DESC) AS bytes_rank
FROM run_log_steps
JOIN run_log_step_costs USING (invocation_id, step_index, model_name, status)
JOIN run_log_summary USING (invocation_id)
WHERE resource_type = 'model'
GROUP BY run_month, target_name, model_name
