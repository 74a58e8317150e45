SELECT lower(raw_traffic_source) AS source, normalized_channel, is_paid
FROM channel_map
QUALIFY row_number() OVER (PARTITION BY source ORDER BY raw_traffic_source) = 1
