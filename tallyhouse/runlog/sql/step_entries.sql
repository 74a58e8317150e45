SELECT invocation_id, log_id, project_id, unnest(entries) AS entry,
       unnest(range(len(entries))) AS step_index
FROM (SELECT *, json_extract(document, '$.results[*]') AS entries FROM counted_calls)
