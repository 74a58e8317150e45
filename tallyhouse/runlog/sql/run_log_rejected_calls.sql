SELECT * FROM build_runs
WHERE run_results IS NOT NULL
  AND CASE WHEN json_valid(run_results) THEN json_type(run_results) <> 'OBJECT' ELSE true END
