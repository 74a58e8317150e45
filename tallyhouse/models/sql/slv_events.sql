SELECT event_id, user_id, session_id, sequence_number,
       nullif(lower(regexp_replace(event_type, padding, '', 'g')), '') AS event_type,
       browser, traffic_source AS raw_traffic_source,
       coalesce(normalized_channel, 'unknown') AS acquisition_channel,
       ip_address, city, state, postal_code, uri, created_at, event_date,
       row_number() OVER (PARTITION BY session_id ORDER BY sequence_number NULLS FIRST, event_id)
           AS session_event_rank
FROM brz_events
LEFT JOIN channel_entries ON source = lower(traffic_source)
JOIN run_constants ON true
