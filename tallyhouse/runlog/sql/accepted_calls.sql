SELECT *,
       coalesce(nullif(document ->> '$.metadata.invocation_id', ''),
                concat('github-', ci_run_id, '-', commit_sha[:8])) AS invocation_id
FROM (SELECT *, try_cast(run_results AS JSON) AS document FROM build_runs)
ANTI JOIN run_log_rejected_calls USING (log_id)
