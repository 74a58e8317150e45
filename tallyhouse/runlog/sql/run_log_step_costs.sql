WITH reported AS (
    SELECT invocation_id, step_index, project_id, json_extract(entry, 'adapter_response') AS reply,
           coalesce(nullif(reply ->> 'job_id', ''), reply ->> 'jobId', '') AS job_id,
           [trim(b::VARCHAR, '"')
            FOR b IN json_extract(reply, ['bytes_processed', 'bytesProcessed'])
            IF b::VARCHAR NOT IN ('null', '""', '0')][1] AS bytes
    FROM step_entries
)
SELECT invocation_id, step_index, model_name, status, reported.job_id,
       if(job.job_id IS NULL, reply ->> 'state', job.state) AS job_state,
       if(job.job_id IS NULL, if(status = 'pass', 'success', status),
          if(error_result IS NULL, 'success', error_result.reason)) AS job_result,
       coalesce(if(job.job_id IS NULL, if(bytes ~ '^[+-]?[0-9]+$', try_cast(bytes AS BIGINT), 0),
                   total_bytes_processed), 0) AS bytes_consumed_bytes,
       bytes_consumed_bytes / 2 ^ 20 AS bytes_consumed_mb,
       bytes_consumed_bytes / 2 ^ 30 AS bytes_consumed_gb,
       bytes_consumed_bytes / 2 ^ 40 AS bytes_consumed_tb
FROM run_log_steps
JOIN reported USING (invocation_id, step_index)
LEFT JOIN (SELECT * FROM warehouse_jobs WHERE job_id <> '') job USING (project_id, job_id)
